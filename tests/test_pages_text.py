"""Response envelopes, dictionaries, tokens and phrase matching."""

import json

from pyspark.sql import functions as F

from crmlake.functions.text import ngrams, phrase_key, tokens
from crmlake.plans import dictionaries, text
from crmlake.sources import pages
from tests.landing import landing, write_root

CATEGORY = {"id": 3, "name": "", "sort": 0, "isDefault": "y"}


def page(i, entity, body, params=None, run="full-20251001T0000"):
    row = {"entity": entity, "params": json.dumps(params or {"method": "x"}), "body": json.dumps(body, ensure_ascii=False)}
    lr = landing(i, run)
    row.update({k: lr[k] for k in ("run_id", "shard", "page_start", "landed_at")})
    return row


def test_category_envelopes(spark, data_dir):
    rows = [
        page(0, "deal_category", {"result": [CATEGORY]}, run="r1"),
        page(1, "deal_category", {"result": {"categories": [CATEGORY, "bad", 7]}}, run="r2"),
        page(2, "deal_category", {"result": {"categories": CATEGORY}}, run="r3"),
        page(3, "deal_category", {"result": {"0": CATEGORY}}, run="r4"),
        page(4, "deal_category", {"error": "DENIED", "error_description": "No access"}, run="r5"),
    ]
    root = write_root(spark, data_dir, {"crm_pages": rows})
    env = pages.envelope_normalize(spark, root).orderBy("run_id").collect()
    assert [(r.run_id, r.id, r.name, r.sort, r.is_default) for r in env] == [
        (f"r{i}", 3, "", "0", "y") for i in range(1, 5)
    ]
    cats = dictionaries.normalize_categories(spark, root).collect()
    assert [(r.id, r.name, r.sort, r.is_default) for r in cats] == [(3, "Category 3", 500, False)]


def test_page_ingest_skips_errors_and_copies(spark, data_dir):
    users = {"result": [{"ID": "1", "NAME": "Иван"}, {"ID": "2", "NAME": ""}], "total": 2}
    rows = [page(0, "user", users), page(0, "user", users), page(1, "user", {"result": [], "total": 0}),
            page(2, "deal", {"error": "QUERY_LIMIT_EXCEEDED"})]
    root = write_root(spark, data_dir, {"crm_pages": rows})
    got = pages.page_ingest(spark, root).orderBy("pos").collect()
    assert [(r.entity, r.pos, json.loads(r.record)["ID"]) for r in got] == [("user", 0, "1"), ("user", 1, "2")]
    users_df = dictionaries.normalize_users(spark, root).orderBy("id").collect()
    assert [(r.id, r.name, r.is_stub) for r in users_df] == [(1, "Иван", False), (2, None, False)]


def test_tokens_and_overlapping_phrases(spark):
    df = spark.createDataFrame([("<p>Нет бюджета, нет бюджета!</p>[b]OK[/b] ёлка елка",)], "t string")
    toks = df.select(tokens(F.col("t"), strip_markup=True).alias("x")).first().x
    assert toks == ["нет", "бюджета", "нет", "бюджета", "ok", "ёлка", "елка"]
    terms = spark.createDataFrame([("k", "a", "нет бюджета"), ("k", "b", "ёлка")], "kind string, label string, key string")
    hits = text.lexicon_hits(df.selectExpr("1 AS id", "t AS text"), terms).collect()
    assert sorted(r.key for r in hits) == ["нет бюджета", "нет бюджета", "ёлка"]
    grams = spark.createDataFrame([(["a", "a", "a"],)], "x array<string>").select(ngrams(F.col("x"), 2)).first()[0]
    assert grams == ["a a", "a a"]
    assert spark.range(1).select(phrase_key(F.lit("  Нет   Бюджета "))).first()[0] == "нет бюджета"


def test_sentiment_scores(spark):
    # made-up sales notes for the test
    texts = spark.createDataFrame([(1, "Отлично, спасибо"), (2, "проблема и отлично"), (3, "нейтрально")],
                                  "id bigint, text string")
    lexicon = spark.createDataFrame(
        [(" Отлично", "sentiment", "positive", "ru"), ("спасибо", "sentiment", "positive", "ru"),
         ("проблема", "sentiment", "negative", "ru"), ("отлично", "sentiment", "positive", "ru")],
        "term string, kind string, label string, lang string",
    )
    got = {r.id: r.score for r in text.scored_texts(texts, lexicon).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: 0.0}
