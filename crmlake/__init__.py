"""crmlake: CRM export warehousing and sales analytics on Spark.

Landed CRM list exports (companies, contacts, deals, activities and raw
response pages) are cleaned into typed warehouse tables, merged by key,
repaired with placeholder rows, and turned into per-deal communication
features and sales reports.  Every job is a DataFrame transformation, so
Catalyst and adaptive execution choose the physical plan.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
