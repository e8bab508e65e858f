"""Activity texts: transcripts, search, lexicon sentiment, TF-IDF keywords, phrase tags.

A text is the call transcript of an activity when there is a non-empty
one, else its description.  Lexicon matching joins lower-cased token
sequences to the normalised terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.text import ngrams, phrase_key, tokens
from crmlake.operators.merge import column_patch
from crmlake.plans.patterns import CALL, DEAL_OWNER
from crmlake.plans.warehouse import Warehouse

SENTIMENT_LABELS = ["positive", "negative"]
TAG_KINDS = {"objection": "objections", "pain_point": "pain_points", "email_class": "email_classes"}

# Buckets that split one deal's terms for the first ranking level.
TERM_BUCKETS = 16

# Keys over which the deals that use one term are spread.
TERM_SALTS = 16

# Terms searched by default: "commercial proposal" in Russian.
DEFAULT_SEARCH_TERMS = ["коммерческое", "предложение"]


# --- transcripts and texts ---------------------------------------------------------------


def latest_transcripts(transcripts: DataFrame) -> DataFrame:
    """One transcript per activity id: the latest transcribed one (a NULL transcript clears)."""
    return transcripts.groupBy(F.col("activity_id").alias("id")).agg(
        F.max_by("transcript", "transcribed_at").alias("call_transcript")
    )


def patch_transcripts(activities: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Update-only patch of ``call_transcript``; transcripts of unknown activities are dropped."""
    acts = activities if "call_transcript" in activities.columns else activities.withColumn(
        "call_transcript", F.lit(None).cast("string")
    )
    # Texts unpack to many times their files' size, too much to gather on the driver.
    return column_patch(acts, latest_transcripts(transcripts).hint("merge"), "id", ["call_transcript"], insert=False)


def new_transcripts(activities: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Latest transcripts (``id``, ``call_transcript``) that differ from what the activities hold; cleared ones are null."""
    held = activities.select("id", F.col("call_transcript").alias("_held"))
    latest = latest_transcripts(transcripts).hint("merge").join(held, "id")
    return latest.where(~F.col("_held").eqNullSafe(F.col("call_transcript"))).drop("_held")


def _patched(wh: Warehouse, columns: list[str]) -> DataFrame:
    acts = wh.activities(columns)
    return patch_transcripts(acts, wh.table("call_transcripts"))


def texts_of(activities: DataFrame) -> DataFrame:
    """Described activities with their text: a non-empty transcript, else the description."""
    described = activities.where(F.col("description").isNotNull())
    text = F.when(
        F.col("call_transcript").isNotNull() & (F.col("call_transcript") != ""), F.col("call_transcript")
    ).otherwise(F.col("description"))
    return described.withColumn("text", text)


def transcript_patch(spark: SparkSession, root: str) -> DataFrame:
    """Call transcripts patched onto activities, without inserting activities."""
    wh = Warehouse(spark, root)
    return _patched(wh, ["id", "call_recording_url"]).select("id", "call_transcript", "call_recording_url")


def activity_text(spark: SparkSession, root: str) -> DataFrame:
    """The text of each described activity: its transcript when present, else its description."""
    wh = Warehouse(spark, root)
    acts = _patched(wh, ["id", "owner_type_id", "owner_id", "description"])
    return texts_of(acts).select("id", "owner_type_id", "owner_id", "text")


def transcription_backlog(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Calls with a recording but no transcript yet, lowest ids first."""
    wh = Warehouse(spark, root)
    acts = _patched(wh, ["id", "type_id", "call_recording_url", "created"])
    todo = acts.where(
        (F.col("type_id") == CALL) & F.col("call_recording_url").isNotNull() & F.col("call_transcript").isNull()
    )
    return todo.orderBy("id").limit(n).select("id", "call_recording_url", "created")


def activity_search(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    """Activities whose subject and description together contain every search term."""
    terms = [t.lower() for t in (terms or DEFAULT_SEARCH_TERMS)]
    acts = Warehouse(spark, root).activities(["id", "owner_type_id", "owner_id", "subject", "description"])
    toks = tokens(F.concat_ws(" ", F.col("subject"), F.col("description")))
    found = F.lit(True)
    for t in terms:
        found = found & F.array_contains(toks, t)
    return acts.where(found).select("id", "owner_type_id", "owner_id")


# --- lexicon ------------------------------------------------------------------------------


def lexicon_terms(lexicon: DataFrame, kinds: list[str]) -> DataFrame:
    """Distinct ``kind``, ``label`` and normalised term (``key``) of the given kinds."""
    rows = lexicon.where(F.col("kind").isin(kinds)).select("kind", "label", phrase_key(F.col("term")).alias("key"))
    return rows.where(F.col("key") != "").distinct()


def lexicon_hits(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every occurrence of a term in a text: the text's ``id`` and ``owner_id`` if any, ``kind``, ``label``, ``key``.

    The word sequences of each length that terms have are joined to the terms,
    so neither the number of terms nor that of texts is limited.
    """
    lengths = [row[0] for row in terms.select(F.size(F.split("key", " "))).distinct().collect()]
    own = [c for c in ("id", "owner_id") if c in texts.columns]
    words = texts.select(*own, tokens(F.col("text"), strip_markup=True).alias("_words"))
    sequences = F.flatten(F.array(*(ngrams(F.col("_words"), n) for n in sorted(lengths)))) if lengths else F.array().cast("array<string>")
    return words.select(*own, F.explode(sequences).alias("key")).join(terms, "key")


def scored_texts(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each text with its sentiment score: (positive - negative) / all lexicon occurrences."""
    terms = lexicon_terms(lexicon.where(F.col("label").isin(SENTIMENT_LABELS)), ["sentiment"])
    counts = lexicon_hits(texts.select("id", "text"), terms).groupBy("id").agg(
        F.count_if(F.col("label") == "positive").alias("_p"), F.count_if(F.col("label") == "negative").alias("_n")
    )
    p, n = F.col("_p"), F.col("_n")
    score = F.coalesce((p - n) / (p + n), F.lit(0.0))
    return texts.join(counts, "id", "left").withColumn("score", score.cast("double")).drop("_p", "_n")


def _deal_texts(wh: Warehouse, columns: list[str]) -> DataFrame:
    acts = _patched(wh, columns)
    texts = texts_of(acts).where(F.col("owner_type_id") == DEAL_OWNER)
    deals = wh.deals(["id"]).select(F.col("id").alias("owner_id"))
    return texts.join(deals, "owner_id", "left_semi")


def deal_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: number of texts, mean lexicon sentiment and share of positive texts."""
    wh = Warehouse(spark, root)
    texts = _deal_texts(wh, ["id", "owner_type_id", "owner_id", "description"])
    scored = scored_texts(texts, wh.table("phrase_lexicon"))
    return scored.groupBy(F.col("owner_id").alias("deal_id")).agg(
        F.count(F.lit(1)).alias("texts"),
        F.avg("score").alias("sentiment_score"),
        (F.count_if(F.col("score") > 0) / F.count(F.lit(1))).alias("positive_ratio"),
    )


def manager_monthly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean text sentiment per responsible manager and calendar month of the activity."""
    wh = Warehouse(spark, root)
    acts = _patched(wh, ["id", "responsible_id", "created", "description"])
    scored = scored_texts(texts_of(acts), wh.table("phrase_lexicon"))
    return scored.groupBy("responsible_id", F.trunc(F.to_date("created"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("texts"),
        F.avg("score").alias("sentiment_score"),
    )


# --- keywords -----------------------------------------------------------------------------


def deal_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top ``k`` TF-IDF terms of each deal's activity texts; ties broken by term.

    Term counts are grouped per (deal, term) with map-side combining, document
    frequency per term likewise; ranking is an exact two-level top-k over term
    buckets, so the final per-deal window sees at most ``k`` terms per bucket.
    """
    wh = Warehouse(spark, root)
    texts = _deal_texts(wh, ["id", "owner_type_id", "owner_id", "description"])
    words = texts.select(
        F.col("owner_id").alias("deal_id"), F.explode(tokens(F.col("text"), strip_markup=True)).alias("term")
    )
    tf = words.groupBy("deal_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = tf.select("deal_id").distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    # A term that nearly every deal uses is joined under several keys.
    spread = df.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(TERM_SALTS - 1))))
    salted = tf.withColumn("_salt", F.pmod(F.xxhash64("deal_id"), F.lit(TERM_SALTS)).cast("int"))
    scored = salted.join(spread, ["term", "_salt"]).select(
        "deal_id", "term", (F.col("tf") * F.log(n_docs / F.col("df"))).alias("score")
    ).where(F.col("score") > 0)
    # Exact top-k in two levels: the best k inside each (deal, term bucket), then the best k of those
    # candidates per deal, so no task orders all distinct terms of a very active deal.
    order = [F.col("score").desc(), F.col("term")]
    bucket = F.pmod(F.xxhash64("term"), F.lit(TERM_BUCKETS))
    first = Window.partitionBy("deal_id", "_bucket").orderBy(*order)
    candidates = scored.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(first)).where(
        F.col("_r") <= k
    )
    w = Window.partitionBy("deal_id").orderBy(*order)
    ranked = candidates.select("deal_id", "term", "score", F.row_number().over(w).alias("rank")).where(
        F.col("rank") <= k
    )
    return ranked.select("deal_id", F.col("rank").cast("bigint"), "term", "score")


# --- phrase tags --------------------------------------------------------------------------


def tag_sets(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per deal with texts: sorted distinct labels of each tag kind found in its texts."""
    hits = lexicon_hits(texts, lexicon_terms(lexicon, list(TAG_KINDS)))
    found = hits.select("owner_id", "kind", "label").distinct().groupBy("owner_id").agg(
        *(F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("label")))).alias(out) for kind, out in TAG_KINDS.items())
    )
    none = F.array().cast("array<string>")
    return texts.select("owner_id").distinct().join(found, "owner_id", "left").select(
        F.col("owner_id").alias("deal_id"), *(F.coalesce(out, none).alias(out) for out in TAG_KINDS.values())
    )


def phrase_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: sets of objection, pain-point and email-class tags found in its activity texts."""
    wh = Warehouse(spark, root)
    texts = _deal_texts(wh, ["id", "owner_type_id", "owner_id", "description"])
    return tag_sets(texts, wh.table("phrase_lexicon"))


def phrase_tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Overall frequency of each tag: deals carrying it and their share of tagged-text deals."""
    tags = phrase_tags(spark, root)
    long = tags.select(
        "deal_id",
        F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(out).alias("labels")) for kind, out in TAG_KINDS.items()
        ])).alias("k"),
    ).select("deal_id", F.col("k.kind").alias("kind"), F.explode("k.labels").alias("label"))
    per = long.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("deals"))
    total = tags.agg(F.count(F.lit(1)).cast("double")).scalar()
    return per.select("kind", "label", "deals", (F.col("deals") / total).alias("share"))
