"""Landed export tables.

Each ``*_records`` table holds one row per record per landing: the source
fields as text plus the landing columns below.  The same version may land
in several runs, whole pages may be stored twice, and versions may land
late, after a newer one.  Readers here only locate and load; cleaning and
version selection happen in :mod:`crmlake.plans.entities`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns every landed record table carries besides the source fields.
LANDING_COLUMNS = ["run_id", "shard", "page_start", "page_pos", "total", "landed_at"]

# Source record table of each warehouse entity.
RECORD_TABLES = {
    "company": "company_records",
    "contact": "contact_records",
    "deal": "deal_records",
    "activity": "activity_records",
}

# Source field holding the modification time that orders an entity's versions.
MODIFIED_FIELD = {
    "company": "DATE_MODIFY",
    "contact": "DATE_MODIFY",
    "deal": "DATE_MODIFY",
    "activity": "LAST_UPDATED",
    "lead": "DATE_MODIFY",
}

ENTITIES = ["company", "contact", "deal", "activity"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one landed table (a Parquet file or folder) below ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_records(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Landed records of one entity: company, contact, deal or activity."""
    return read_table(spark, root, RECORD_TABLES[entity])


def source_fields(df: DataFrame) -> list[str]:
    """The source record fields of a landed table (everything but landing columns)."""
    return [c for c in df.columns if c not in LANDING_COLUMNS]
