"""Landed API response pages (``crm_pages``).

A page row holds the request parameters and the response body as JSON
text.  Bodies come in several envelopes: a list ``result``, a keyed
object (its values are the records), ``{"categories": ...}`` for pipeline
categories, a single record for detail requests, or an ``error``.  Each
body is parsed once with ``from_json``; nested records are kept as their
compact JSON text so every field survives for later typed reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.sources.landed import read_table

# Columns that identify a page; rows equal in them are copies of one page.
PAGE_KEY = ["entity", "run_id", "shard", "page_start", "params"]

# Entities whose pages are record listings.
LIST_ENTITIES = ["lead", "user", "deal_stage", "lead_status", "deal_category", "deal"]

ENVELOPE = "struct<result:string,total:string,error:string,error_description:string>"


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_pages")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page: stored copies collapse; the first landing time is kept."""
    return pages.groupBy(*PAGE_KEY).agg(
        F.max("body").alias("body"),
        F.min("landed_at").alias("landed_at"),
    )


def with_envelope(pages: DataFrame) -> DataFrame:
    """Add the parsed envelope ``env`` (result text, total, error fields)."""
    return pages.withColumn("env", F.from_json("body", ENVELOPE))


def _is_object(text: Column) -> Column:
    return F.startswith(F.ltrim(text), F.lit("{"))


def _is_list(text: Column) -> Column:
    return F.startswith(F.ltrim(text), F.lit("["))


def _items(result: Column, categories: bool) -> Column:
    """The record texts of a result: list elements, or the values of a keyed object."""
    as_list = F.from_json(result, "array<string>")
    as_map = F.from_json(result, "map<string,string>")
    keyed = F.map_values(as_map)
    if not categories:
        return F.when(_is_list(result), as_list).when(_is_object(result), keyed)
    inner = as_map.getItem("categories")
    wrapped = (
        F.when(_is_list(inner), F.from_json(inner, "array<string>"))
        .when(_is_object(inner), F.array(inner))
    )
    has_categories = F.map_contains_key(as_map, F.lit("categories"))
    return (
        F.when(_is_list(result), as_list)
        .when(_is_object(result) & F.coalesce(has_categories, F.lit(False)), wrapped)
        .when(_is_object(result), keyed)
    )


def page_records(pages: DataFrame, entities: list[str] | None = None) -> DataFrame:
    """Flatten list pages into one row per record, in listing order.

    Output: entity, run_id, shard, page_start, params, landed_at, pos, record
    (the element as compact JSON text).  Copies of a page yield their records
    once; error and empty pages yield nothing.  Pipeline category pages follow
    the category envelope rules, and their non-object items are skipped.
    """
    entities = entities or LIST_ENTITIES
    pages = distinct_pages(pages.where(F.col("entity").isin(entities)))
    env = F.from_json("body", ENVELOPE).getField("result")
    items = F.when(F.col("entity") == "deal_category", _items(env, True)).otherwise(_items(env, False))
    exploded = pages.select(
        "entity", "run_id", "shard", "page_start", "params", "landed_at",
        F.posexplode_outer(items).alias("pos", "record"),
    ).where(F.col("record").isNotNull())
    keep = (F.col("entity") != "deal_category") | _is_object(F.col("record"))
    return exploded.where(keep).withColumn("pos", F.col("pos").cast("bigint"))


def page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every list page of the landed pages flattened to one row per record."""
    recs = page_records(read_pages(spark, root))
    return recs.select("entity", "run_id", "shard", "page_start", "pos", "record")


# --- pipeline categories -----------------------------------------------------------------

CATEGORY_FIELDS = "struct<id:string,name:string,sort:string,isDefault:string>"


def category_records(pages: DataFrame) -> DataFrame:
    """Category records of every envelope shape, one row per (run_id, id)."""
    recs = page_records(pages, ["deal_category"])
    parsed = recs.select("run_id", "landed_at", "pos", F.from_json("record", CATEGORY_FIELDS).alias("r"))
    typed = parsed.select(
        "run_id",
        "landed_at",
        "pos",
        F.col("r.id").try_cast("double").try_cast("bigint").alias("id"),
        F.col("r.name").alias("name"),
        F.col("r.sort").alias("sort"),
        F.col("r.isDefault").alias("is_default"),
    ).where(F.col("id").isNotNull())
    # A run may carry the same id twice: keep the last one listed.
    return (
        typed.groupBy("run_id", "id")
        .agg(F.max_by(F.struct("name", "sort", "is_default", "landed_at"), F.struct("landed_at", "pos")).alias("v"))
        .select("run_id", "id", "v.name", "v.sort", "v.is_default", "v.landed_at")
    )


def envelope_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline category pages of every envelope shape as one row per category record."""
    recs = category_records(read_pages(spark, root))
    return recs.select("run_id", "id", "name", "sort", "is_default")


# --- source volume probes ----------------------------------------------------------------


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per probed entity and filter: availability, totals, returned records, error text."""
    pages = distinct_pages(read_pages(spark, root).where(F.col("entity") == "probe"))
    params = F.from_json("params", "struct<probe:string,filter:string>")
    env = F.from_json("body", ENVELOPE)
    result = env.getField("result")
    listed = F.from_json(result, "array<string>")
    first = F.try_element_at(listed, F.lit(1))
    total_num = env.getField("total").try_cast("double")
    has_error = env.getField("error").isNotNull() | env.getField("error_description").isNotNull()
    rows = pages.select(
        params.getField("probe").alias("probe"),
        params.getField("filter").alias("filter"),
        (~has_error).alias("available"),
        F.coalesce(total_num.try_cast("bigint"), F.lit(0).cast("bigint")).alias("total"),
        F.coalesce(F.when(_is_list(result), F.size(listed)), F.lit(0)).cast("bigint").alias("returned"),
        F.when(_is_object(first), F.get_json_object(first, "$.ID")).alias("first_id"),
        F.coalesce(env.getField("error_description"), env.getField("error")).alias("error"),
        "landed_at",
    )
    return (
        rows.groupBy("probe", "filter")
        .agg(F.max_by(F.struct("available", "total", "returned", "first_id", "error"), "landed_at").alias("v"))
        .select("probe", "filter", "v.available", "v.total", "v.returned", "v.first_id", "v.error")
    )
