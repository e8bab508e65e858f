"""Plan checks: JVM-only expressions, no pairwise joins, shuffles only where keys change."""

import pytest

from crmlake.plans import dictionaries, entities, patterns, reports, sync, text
from crmlake.sources import pages

LAZY_QUERIES = {
    "normalize_deals": entities.normalize_deals, "normalize_activities": entities.normalize_activities,
    "normalize_stages": dictionaries.normalize_stages, "normalize_users": dictionaries.normalize_users,
    "page_ingest": pages.page_ingest, "source_profile": pages.source_profile,
    "deal_patterns": patterns.deal_patterns, "longest_silence": patterns.longest_silence,
    "response_time": patterns.response_time, "first_contact": patterns.first_contact,
    "top_managers": reports.top_managers, "deals_analytics": reports.deals_analytics,
    "win_rate_by_segment": reports.win_rate_by_segment, "stage_funnel": reports.stage_funnel,
    "weekly_trend": reports.weekly_trend, "predicted_close": reports.predicted_close,
    "deal_sentiment": text.deal_sentiment, "deal_keywords": text.deal_keywords, "phrase_tags": text.phrase_tags,
    "sync_cursor": sync.sync_cursor, "late_versions": sync.late_versions, "page_audit": sync.page_audit,
    
}


def plan_text(spark, df) -> str:
    df.createOrReplaceTempView("checked_query")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM checked_query").first()[0]


@pytest.mark.parametrize("name", sorted(LAZY_QUERIES))
def test_no_python_rows_and_no_pairwise_joins(spark, data_dir, name):
    plan = plan_text(spark, LAZY_QUERIES[name](spark, f"{data_dir}/sf0.001"))
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert banned not in plan, f"{name} uses {banned}"


def test_scan_reads_only_needed_fields(spark, data_dir):
    plan = plan_text(spark, reports.manager_win_share(spark, f"{data_dir}/sf0.001"))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "DESCRIPTION" not in read and "TITLE" not in read and "ASSIGNED_BY_ID" in read


def test_features_join_reuses_key_partitioning(spark, data_dir):
    """Deals and grouped features are both partitioned by deal id: the join adds no exchange of its own."""
    plan = plan_text(spark, patterns.deal_patterns(spark, f"{data_dir}/sf0.001"))
    # deals: one exchange (version choice); activities: version choice, day level, deal level.
    assert plan.count("Exchange hashpartitioning") <= 4
