"""Jobs without caps on their inputs, and results worked out by hand."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from crmlake.plans import reports, sync, text
from tests.landing import landing, write_root


def test_a_lexicon_of_any_size_is_matched(spark):
    # made-up terms and texts for the test
    words = [(f"term{i}", "sentiment", "positive" if i % 2 else "negative", "en") for i in range(12_000)]
    texts = spark.createDataFrame([(i, i % 3, f"x term{i} y term{i + 1} term{i}") for i in (1, 6_000, 11_998)], "id long, owner_id long, text string")
    lexicon = spark.createDataFrame(words, "term string, kind string, label string, lang string")
    scores = {r.id: round(r.score, 6) for r in text.scored_texts(texts, lexicon).collect()}
    assert scores == {1: 0.333333, 6_000: -0.333333, 11_998: -0.333333}
    tags = text.tag_sets(texts, lexicon.withColumn("kind", F.lit("objection")))
    assert {r.deal_id: (r.objections, r.pain_points) for r in tags.collect()} == {k: (["negative", "positive"], []) for k in (0, 1)}


def test_every_incomplete_deal_is_backfilled(spark):
    deals = spark.range(1, 1_501).selectExpr("id", "CAST(NULL AS string) AS type_id", "CAST(NULL AS bigint) AS category_id")
    details = spark.range(1_001, 1_501).selectExpr("id", "'SALE' AS type_id", "2L AS category_id")
    assert sync.backfill(deals, details).where("backfilled").count() == 500
    assert sync.backfill(deals, details, 1_000).where("backfilled").count() == 0


def test_rates_and_means_are_rounded_once(spark):
    rows = [(4_999, 29_997, 16.66), (1, 3, 33.33), (2, 3, 66.67), (1, 800, 0.13), (0, 5, 0.0), (0, 0, None)]
    found = spark.createDataFrame(rows, "part long, whole long, want double").select(reports.rate(F.col("part"), F.col("whole"), 2).alias("got"), "want")
    assert all(r.got == r.want for r in found.collect())
    # 0.00499999 is below half a cent, though six decimals make it 0.005
    cents = spark.sql("SELECT 499999BD AS cents, 1000000L AS n").select(reports.rounded_quotient(F.col("cents"), F.col("n")))
    assert cents.first()[0] == 0
    assert spark.sql("SELECT -5BD AS a, 2L AS n").select(reports.rounded_quotient(F.col("a"), F.col("n"))).first()[0] == -3


def test_deals_without_a_pipeline_are_a_group_of_the_funnel(spark, data_dir):
    stages = {"result": [{"STATUS_ID": "C1:NEW", "NAME": "New", "SORT": "10", "ENTITY_ID": "DEAL_STAGE_1"}, {"STATUS_ID": "C1:WON", "NAME": "Won", "SORT": "20", "ENTITY_ID": "DEAL_STAGE_1"}]}
    listed = {k: v for k, v in landing(0).items() if k in ("run_id", "shard", "page_start", "landed_at")}
    pages = [
        {"entity": "deal_stage", "params": json.dumps({"filter": {"ENTITY_ID": "DEAL_STAGE_1"}}), "body": json.dumps(stages), **listed},
        {"entity": "deal_category", "params": "{}", "body": json.dumps({"result": [{"id": 1, "name": "Sales", "sort": 10, "isDefault": "Y"}]}), **listed},
    ]
    deals = [{"ID": str(i), "CATEGORY_ID": category, "STAGE_ID": "C1:NEW", "OPPORTUNITY": "10.00", "DATE_MODIFY": "2025-01-01T00:00:00+03:00", **landing(i)} for i, category in enumerate(["1", "1", "", ""], 1)]
    rows = reports.stage_funnel(spark, write_root(spark, data_dir, {"crm_pages": pages, "deal_records": deals})).collect()
    found = {(r.category_id, r.stage_id): (r.deals, r.amount, r.share) for r in rows}
    assert len(rows) == 3
    assert found == {(1, "C1:NEW"): (2, Decimal("20.00"), 1.0), (None, "C1:NEW"): (2, Decimal("20.00"), 1.0), (1, "C1:WON"): (0, None, 0.0)}


def test_fields_of_invalid_json_are_null(spark, data_dir):
    texts = ['{"UF_CRM_DELIVERY": "x", "UF_CRM_PRIORITY": "3"}', '{"UF_CRM_DELIVERY": "x"} junk', "", None]
    deals = [{"ID": str(i), "UF_CRM_FIELDS": t, "DATE_MODIFY": "2025-01-01T00:00:00+03:00", **landing(i)} for i, t in enumerate(texts, 1)]
    found = {r.id: (r.delivery, r.priority) for r in sync.raw_field_lookup(spark, write_root(spark, data_dir, {"deal_records": deals})).collect()}
    assert found == {1: ("x", 3), 2: (None, None), 3: (None, None), 4: (None, None)}
