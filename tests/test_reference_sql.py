"""Spark queries against their DuckDB reference statements on the sf0.01 tables."""

import pytest

from crmlake.plans import dictionaries, entities, loads, patterns, reports, sync, text
from crmlake.sources import pages
from crmlake.plans.reference_sql import REFERENCE_SQL
from tests.compare import duck, duck_rows, spark_rows

QUERIES = {
    "normalize_deals": entities.normalize_deals,
    "normalize_activities": entities.normalize_activities,
    "deal_activities": patterns.deal_activities_job,
    "deal_patterns": patterns.deal_patterns,
    "deal_patterns_basic": patterns.deal_patterns_basic,
    "pattern_extras": patterns.pattern_extras,
    "manager_win_share": reports.manager_win_share,
    "deals_by_year": reports.deals_by_year,
    "activity_type_counts": reports.activity_type_counts,
    "call_hour_duration": reports.call_hour_duration,
    "call_hour_success": reports.call_hour_success,
    "won_by_touches": reports.won_by_touches,
    "win_rate_by_touches": reports.win_rate_by_touches,
    "touch_distribution": reports.touch_distribution,
    "won_deal_averages": reports.won_deal_averages,
    "stale_deals": reports.stale_deals,
    "longest_silence": patterns.longest_silence,
    "first_contact": patterns.first_contact,
    "response_time": patterns.response_time,
    "changed_since": sync.changed_since,
    "run_ledger": sync.run_ledger,
    "year_range_counts": reports.year_range_counts,
    "normalize_companies": entities.normalize_companies,
    "normalize_contacts": entities.normalize_contacts,
    "normalize_users": dictionaries.normalize_users,
    "top_managers": reports.top_managers,
    "manager_leaderboard": reports.manager_leaderboard,
    "table_counts": reports.table_counts,
    "closed_deal_features": reports.closed_deal_features,
    "deals_analytics": reports.deals_analytics,
    "transcript_patch": text.transcript_patch,
    "activity_text": text.activity_text,
    "activity_search": text.activity_search,
    "enrichment_candidates": sync.enrichment_candidates,
    "win_rate_by_segment": reports.win_rate_by_segment,
    "predicted_close": reports.predicted_close,
    "deal_risk": reports.deal_risk,
    "weekly_trend": reports.weekly_trend,
    "upsert_replay": sync.upsert_replay,
    "recent_runs": sync.recent_runs,
    "field_completeness": reports.field_completeness,
    "deal_sentiment": text.deal_sentiment,
    "manager_monthly_sentiment": text.manager_monthly_sentiment,
    "phrase_tags": text.phrase_tags,
    "phrase_tag_frequency": text.phrase_tag_frequency,
    "deal_keywords": text.deal_keywords,
    "transcription_backlog": text.transcription_backlog,
    "raw_field_lookup": sync.raw_field_lookup,
    "deal_backfill": sync.deal_backfill,
    "sync_cursor": sync.sync_cursor,
    "source_profile": pages.source_profile,
    "envelope_normalize": pages.envelope_normalize,
    "normalize_categories": dictionaries.normalize_categories,
    "normalize_stages": dictionaries.normalize_stages,
    "stage_funnel": reports.stage_funnel,
    "normalize_lead_statuses": dictionaries.normalize_lead_statuses,
    "won_lost_contrast": reports.won_lost_contrast,
    "normalize_leads": dictionaries.normalize_leads,
    "page_audit": sync.page_audit,
    "late_versions": sync.late_versions,
    "field_reject_counts": sync.field_reject_counts,
    "table_conform": sync.table_conform,
    "refresh_patterns": loads.refresh_patterns,
    "full_sync": loads.full_sync,
    "analytics_refresh": loads.analytics_refresh,
    "outcome_samples": loads.outcome_samples,
    "page_ingest": pages.page_ingest,
    "manager_activity_load": reports.manager_activity_load,
    "lead_conversion": reports.lead_conversion,
}


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, data_dir, con, name):
    df = QUERIES[name](spark, f"{data_dir}/sf0.01")
    got = spark_rows(df)
    want = duck_rows(con, REFERENCE_SQL[name], df.columns)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]
