"""Dictionaries, staff and leads built from landed list pages.

Pipelines, stages and lead statuses are small reference tables; the staff
list fills the managers table; lead list pages fill the leads table.  The
record texts come from :func:`crmlake.sources.pages.page_records` and are
read with ``from_json`` into all-string structs, then typed with the same
cleaning rules as the record tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.clean import (
    blank_to_null,
    clean_amount,
    clean_flag,
    clean_id,
    clean_integer,
    first_value,
    order_micros,
    wall_clock,
)
from crmlake.operators.versions import latest_versions
from crmlake.sources.pages import category_records, page_records, read_pages

# Sort position given to a dictionary entry whose sort is missing or zero.
DEFAULT_SORT = 500

MANAGER_COLUMNS = [
    "id", "name", "last_name", "email", "active", "is_admin", "work_position", "personal_mobile",
    "time_zone", "date_register", "last_activity_date", "is_stub",
]
LEAD_COLUMNS = [
    "id", "title", "name", "last_name", "company_title", "status_id", "status_semantic_id", "source_id",
    "opportunity", "currency_id", "phone", "email", "assigned_by_id", "created_by_id", "date_create",
    "date_modify", "date_closed", "comments",
]

STATUS_FIELDS = "struct<STATUS_ID:string,NAME:string,SORT:string,COLOR:string,SEMANTICS:string>"
USER_FIELDS = (
    "struct<ID:string,NAME:string,LAST_NAME:string,EMAIL:string,ACTIVE:string,IS_ADMIN:string,"
    "WORK_POSITION:string,PERSONAL_PHONE:string,PERSONAL_MOBILE:string,TIME_ZONE:string,"
    "DATE_REGISTER:string,LAST_ACTIVITY_DATE:string>"
)
MULTI = "array<struct<VALUE:string,TYPE:string>>"
LEAD_FIELDS = (
    "struct<ID:string,TITLE:string,NAME:string,LAST_NAME:string,SECOND_NAME:string,COMPANY_TITLE:string,"
    "STATUS_ID:string,STATUS_SEMANTIC_ID:string,SOURCE_ID:string,SOURCE_DESCRIPTION:string,"
    f"OPPORTUNITY:string,CURRENCY_ID:string,PHONE:{MULTI},EMAIL:{MULTI},ASSIGNED_BY_ID:string,"
    "CREATED_BY_ID:string,DATE_CREATE:string,DATE_MODIFY:string,DATE_CLOSED:string,COMMENTS:string>"
)


def _sort(text) -> F.Column:
    v = clean_integer(text)
    return F.when(v.isNull() | (v == 0), F.lit(DEFAULT_SORT).cast("bigint")).otherwise(v)


def _name_or(name, fallback) -> F.Column:
    return F.when(F.col(name).isNull() | (F.col(name) == ""), fallback).otherwise(F.col(name))


def categories(pages: DataFrame) -> DataFrame:
    """Pipeline dictionary from the latest run whose category pages yield records."""
    recs = category_records(pages)
    latest = recs.groupBy().agg(F.max_by("run_id", "landed_at").alias("run_id"))
    chosen = recs.join(latest, "run_id", "left_semi")
    return chosen.select(
        F.col("id"),
        _name_or("name", F.concat(F.lit("Category "), F.col("id").cast("string"))).alias("name"),
        _sort(F.col("sort")).alias("sort"),
        F.coalesce(F.col("is_default") == "Y", F.lit(False)).alias("is_default"),
    )


def _status_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Records of the latest page per ENTITY_ID filter value, parsed as statuses."""
    recs = page_records(pages, [entity]).withColumn(
        "entity_id", F.get_json_object("params", "$.filter.ENTITY_ID")
    )
    latest = recs.groupBy("entity_id").agg(
        F.max_by(F.struct("run_id", "shard", "page_start"), F.struct("landed_at", "run_id")).alias("p")
    ).select("entity_id", "p.run_id", "p.shard", "p.page_start")
    chosen = recs.join(latest, ["entity_id", "run_id", "shard", "page_start"], "left_semi")
    return chosen.select("entity_id", "pos", F.from_json("record", STATUS_FIELDS).alias("r")).select(
        "entity_id", "pos", "r.*"
    )


def _status_columns(df: DataFrame) -> list:
    return [
        F.col("STATUS_ID").alias("id"),
        _name_or("NAME", F.col("STATUS_ID")).alias("name"),
        _sort(F.col("SORT")).alias("sort"),
        F.col("COLOR").alias("color"),
        F.col("SEMANTICS").alias("semantics"),
    ]


def stages(pages: DataFrame, category_table: DataFrame) -> DataFrame:
    """Stage dictionary: per known pipeline, the stages of its latest stage page."""
    recs = _status_pages(pages, "deal_stage").where(F.col("STATUS_ID").isNotNull())
    cats = category_table.select(
        F.col("id").alias("category_id"),
        F.concat(F.lit("DEAL_STAGE_"), F.col("id").cast("string")).alias("entity_id"),
    )
    joined = recs.join(cats, "entity_id")
    typed = joined.select(
        F.col("STATUS_ID").alias("id"),
        "category_id",
        F.col("STATUS_ID").alias("status_id"),
        _name_or("NAME", F.col("STATUS_ID")).alias("name"),
        _sort(F.col("SORT")).alias("sort"),
        F.col("COLOR").alias("color"),
        F.col("SEMANTICS").alias("semantics"),
        F.struct("category_id", "pos").alias("_o"),
    )
    return latest_versions(typed, "id", "_o")


def lead_statuses(pages: DataFrame) -> DataFrame:
    """Lead status dictionary from the latest status page."""
    recs = _status_pages(pages, "lead_status").where(
        (F.col("entity_id") == "STATUS") & F.col("STATUS_ID").isNotNull()
    )
    typed = recs.select(*_status_columns(recs), F.col("pos").alias("_o"))
    return latest_versions(typed, "id", "_o")


def managers(pages: DataFrame) -> DataFrame:
    """Managers from the staff list; a repeated id keeps its latest landed page."""
    recs = page_records(pages, ["user"])
    r = F.from_json("record", USER_FIELDS)
    rows = recs.select(r.alias("r"), F.struct("landed_at", "run_id", "page_start", "pos").alias("_o")).select(
        "_o", "r.*"
    )
    typed = rows.select(
        clean_integer("ID").alias("id"),
        blank_to_null(F.col("NAME")).alias("name"),
        blank_to_null(F.col("LAST_NAME")).alias("last_name"),
        blank_to_null(F.col("EMAIL")).alias("email"),
        clean_flag("ACTIVE").alias("active"),
        clean_flag("IS_ADMIN").alias("is_admin"),
        blank_to_null(F.col("WORK_POSITION")).alias("work_position"),
        blank_to_null(F.col("PERSONAL_MOBILE")).alias("personal_mobile"),
        blank_to_null(F.col("TIME_ZONE")).alias("time_zone"),
        wall_clock("DATE_REGISTER").alias("date_register"),
        wall_clock("LAST_ACTIVITY_DATE").alias("last_activity_date"),
        F.lit(False).alias("is_stub"),
        "_o",
    ).where(F.col("id").isNotNull())
    return latest_versions(typed, "id", "_o").select(*MANAGER_COLUMNS)


def leads(pages: DataFrame) -> DataFrame:
    """Leads from lead list pages, one row per lead in its latest version."""
    recs = page_records(pages, ["lead"])
    rows = recs.select(
        F.from_json("record", LEAD_FIELDS).alias("r"), "landed_at", "run_id", "page_start", "pos"
    ).select("r.*", "landed_at", "run_id", "page_start", "pos")
    typed = rows.select(
        clean_integer("ID").alias("id"),
        *[blank_to_null(F.col(src)).alias(dst) for src, dst in [
            ("TITLE", "title"), ("NAME", "name"), ("LAST_NAME", "last_name"),
            ("COMPANY_TITLE", "company_title"), ("STATUS_ID", "status_id"),
            ("STATUS_SEMANTIC_ID", "status_semantic_id"), ("SOURCE_ID", "source_id"),
        ]],
        clean_amount("OPPORTUNITY").alias("opportunity"),
        F.coalesce(blank_to_null(F.col("CURRENCY_ID")), F.lit("RUB")).alias("currency_id"),
        first_value("PHONE").alias("phone"),
        first_value("EMAIL").alias("email"),
        clean_id("ASSIGNED_BY_ID").alias("assigned_by_id"),
        clean_id("CREATED_BY_ID").alias("created_by_id"),
        wall_clock("DATE_CREATE").alias("date_create"),
        wall_clock("DATE_MODIFY").alias("date_modify"),
        wall_clock("DATE_CLOSED").alias("date_closed"),
        blank_to_null(F.col("COMMENTS")).alias("comments"),
        F.struct(order_micros(F.col("DATE_MODIFY")), "landed_at", "run_id", "page_start", "pos").alias("_o"),
    ).where(F.col("id").isNotNull())
    return latest_versions(typed, "id", "_o").select(*LEAD_COLUMNS)


# --- (spark, root) jobs ------------------------------------------------------------------


def normalize_categories(spark: SparkSession, root: str) -> DataFrame:
    """Deal pipeline dictionary from the latest category page."""
    return categories(read_pages(spark, root))


def normalize_stages(spark: SparkSession, root: str) -> DataFrame:
    """Deal stage dictionary: per pipeline, the stages listed for it."""
    pages = read_pages(spark, root)
    return stages(pages, categories(pages))


def normalize_lead_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Lead status dictionary from the latest status page."""
    return lead_statuses(read_pages(spark, root))


def normalize_users(spark: SparkSession, root: str) -> DataFrame:
    """Managers table filled from landed staff list pages."""
    return managers(read_pages(spark, root))


def normalize_leads(spark: SparkSession, root: str) -> DataFrame:
    """Leads table filled from landed lead list pages."""
    return leads(read_pages(spark, root))
