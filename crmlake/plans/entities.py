"""Typed warehouse tables from landed CRM records.

Each entity has a column spec: warehouse column -> expression over the
landed source fields.  ``normalize`` projects only the requested columns
(so the Parquet scan reads only their source fields), drops rows whose id
does not parse, and keeps the latest version per id: the greatest
modification instant (offset applied; no offset means the portal zone;
unparseable sorts earliest), ties broken by later landing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.clean import (
    blank_to_null,
    clean_amount,
    clean_date,
    clean_flag,
    clean_id,
    clean_integer,
    first_value,
    join_names,
    order_micros,
    wall_clock,
)
from crmlake.operators.versions import ORDER_COL, landing_order, latest_versions
from crmlake.sources.landed import MODIFIED_FIELD, read_records, source_fields

# Column names of the typed tables, in published order.
DEAL_COLUMNS = [
    "id", "title", "type_id", "stage_id", "stage_semantic_id", "category_id", "opportunity",
    "currency_id", "tax_value", "begindate", "closedate", "date_create", "date_modify", "closed",
    "company_id", "contact_id", "lead_id", "assigned_by_id", "created_by_id", "modify_by_id",
    "source_id", "utm_source", "utm_medium", "utm_campaign",
]
ACTIVITY_COLUMNS = [
    "id", "owner_type_id", "owner_id", "type_id", "provider_id", "direction", "subject",
    "description", "description_type", "created", "last_updated", "start_time", "end_time",
    "deadline", "completed", "is_completed", "call_duration", "responsible_id", "author_id",
    "editor_id",
]
COMPANY_COLUMNS = [
    "id", "title", "company_type", "email", "phone", "web", "address", "date_create",
    "date_modify", "assigned_by_id", "created_by_id", "is_stub",
]
CONTACT_COLUMNS = [
    "id", "name", "second_name", "last_name", "full_name", "post", "company_id", "email", "phone",
    "birthdate", "source_id", "date_create", "date_modify", "assigned_by_id", "created_by_id",
    "is_stub",
]

# Columns each table adds beyond its published list (kept in written tables); ``modified_micros``
# ranks a stored row against versions that land later.
DEAL_EXTRA = ["utm_content", "utm_term", "source_description", "modified_micros", "raw_data"]
ACTIVITY_EXTRA = ["provider_type_id", "priority", "status", "result_value", "call_recording_url",
                  "modified_micros", "raw_data"]
COMPANY_EXTRA = ["modified_micros", "raw_data"]
CONTACT_EXTRA = ["source_description", "modified_micros", "raw_data"]


# The parsed id beside the source fields, which have an ``ID`` of their own.
KEY_COL = "_key"


def _raw(fields: Iterable[str]) -> Column:
    """The whole source record as JSON text, so unmapped fields stay queryable."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def _text(name: str) -> Column:
    return blank_to_null(F.col(name))


def deal_spec(fields: list[str]) -> dict[str, Column]:
    return {
        "id": clean_integer("ID"),
        "title": _text("TITLE"),
        "type_id": _text("TYPE_ID"),
        "stage_id": _text("STAGE_ID"),
        "stage_semantic_id": _text("STAGE_SEMANTIC_ID"),
        "category_id": clean_integer("CATEGORY_ID"),
        "opportunity": clean_amount("OPPORTUNITY"),
        "currency_id": F.coalesce(_text("CURRENCY_ID"), F.lit("RUB")),
        "tax_value": clean_amount("TAX_VALUE"),
        "begindate": wall_clock("BEGINDATE"),
        "closedate": wall_clock("CLOSEDATE"),
        "date_create": wall_clock("DATE_CREATE"),
        "date_modify": wall_clock("DATE_MODIFY"),
        "closed": clean_flag("CLOSED"),
        "company_id": clean_id("COMPANY_ID"),
        "contact_id": clean_id("CONTACT_ID"),
        "lead_id": clean_id("LEAD_ID"),
        "assigned_by_id": clean_id("ASSIGNED_BY_ID"),
        "created_by_id": clean_id("CREATED_BY_ID"),
        "modify_by_id": clean_id("MODIFY_BY_ID"),
        "source_id": _text("SOURCE_ID"),
        "utm_source": _text("UTM_SOURCE"),
        "utm_medium": _text("UTM_MEDIUM"),
        "utm_campaign": _text("UTM_CAMPAIGN"),
        "utm_content": _text("UTM_CONTENT"),
        "utm_term": _text("UTM_TERM"),
        "source_description": _text("SOURCE_DESCRIPTION"),
        "uf_crm_fields": F.col("UF_CRM_FIELDS"),
        "modified_micros": order_micros(F.col("DATE_MODIFY")),
        "raw_data": _raw(fields),
    }


def activity_spec(fields: list[str]) -> dict[str, Column]:
    return {
        "id": clean_integer("ID"),
        "owner_type_id": clean_integer("OWNER_TYPE_ID"),
        "owner_id": clean_id("OWNER_ID"),
        "type_id": clean_integer("TYPE_ID"),
        "provider_id": _text("PROVIDER_ID"),
        "provider_type_id": _text("PROVIDER_TYPE_ID"),
        "direction": clean_integer("DIRECTION"),
        "subject": _text("SUBJECT"),
        "description": _text("DESCRIPTION"),
        "description_type": clean_integer("DESCRIPTION_TYPE"),
        "created": wall_clock("CREATED"),
        "last_updated": wall_clock("LAST_UPDATED"),
        "start_time": wall_clock("START_TIME"),
        "end_time": wall_clock("END_TIME"),
        "deadline": wall_clock("DEADLINE"),
        "completed": wall_clock("COMPLETED"),
        "is_completed": clean_flag("COMPLETED"),
        "call_duration": F.when(F.col("PROVIDER_ID") == "VOXIMPLANT", clean_integer("RESULT_VALUE")),
        "responsible_id": clean_id("RESPONSIBLE_ID"),
        "author_id": clean_id("AUTHOR_ID"),
        "editor_id": clean_id("EDITOR_ID"),
        "priority": clean_integer("PRIORITY"),
        "status": clean_integer("STATUS"),
        "result_value": _text("RESULT_VALUE"),
        "call_recording_url": _text("CALL_RECORD_URL"),
        "modified_micros": order_micros(F.col("LAST_UPDATED")),
        "raw_data": _raw(fields),
    }


def company_spec(fields: list[str]) -> dict[str, Column]:
    return {
        "id": clean_integer("ID"),
        "title": _text("TITLE"),
        "company_type": _text("COMPANY_TYPE"),
        "email": first_value("EMAIL"),
        "phone": first_value("PHONE"),
        "web": F.when(F.col("WEB").isNotNull(), F.to_json(F.col("WEB"), {"ignoreNullFields": "false"})),
        "address": _text("ADDRESS"),
        "date_create": wall_clock("DATE_CREATE"),
        "date_modify": wall_clock("DATE_MODIFY"),
        "assigned_by_id": clean_id("ASSIGNED_BY_ID"),
        "created_by_id": clean_id("CREATED_BY_ID"),
        "is_stub": F.lit(False),
        "modified_micros": order_micros(F.col("DATE_MODIFY")),
        "raw_data": _raw(fields),
    }


def contact_spec(fields: list[str]) -> dict[str, Column]:
    return {
        "id": clean_integer("ID"),
        "name": _text("NAME"),
        "second_name": _text("SECOND_NAME"),
        "last_name": _text("LAST_NAME"),
        "full_name": join_names("NAME", "SECOND_NAME", "LAST_NAME"),
        "post": _text("POST"),
        "company_id": clean_id("COMPANY_ID"),
        "email": first_value("EMAIL"),
        "phone": first_value("PHONE"),
        "birthdate": clean_date("BIRTHDATE"),
        "source_id": _text("SOURCE_ID"),
        "source_description": _text("SOURCE_DESCRIPTION"),
        "date_create": wall_clock("DATE_CREATE"),
        "date_modify": wall_clock("DATE_MODIFY"),
        "assigned_by_id": clean_id("ASSIGNED_BY_ID"),
        "created_by_id": clean_id("CREATED_BY_ID"),
        "is_stub": F.lit(False),
        "modified_micros": order_micros(F.col("DATE_MODIFY")),
        "raw_data": _raw(fields),
    }


SPECS = {
    "deal": (deal_spec, DEAL_COLUMNS),
    "activity": (activity_spec, ACTIVITY_COLUMNS),
    "company": (company_spec, COMPANY_COLUMNS),
    "contact": (contact_spec, CONTACT_COLUMNS),
}

FULL_COLUMNS = {
    "deal": DEAL_COLUMNS + DEAL_EXTRA,
    "activity": ACTIVITY_COLUMNS + ACTIVITY_EXTRA,
    "company": COMPANY_COLUMNS + COMPANY_EXTRA,
    "contact": CONTACT_COLUMNS + CONTACT_EXTRA,
}


def entity_columns(records: DataFrame, entity: str) -> dict[str, Column]:
    spec, _ = SPECS[entity]
    return spec(source_fields(records))


def versioned(records: DataFrame, entity: str, columns: list[str] | None = None) -> DataFrame:
    """Typed rows of every landing (all versions), with the version order struct."""
    spec = entity_columns(records, entity)
    wanted = list(columns or SPECS[entity][1])
    if "id" not in wanted:
        wanted = ["id"] + wanted
    order = landing_order(order_micros(F.col(MODIFIED_FIELD[entity])))
    return records.select(order.alias(ORDER_COL), *[spec[c].alias(c) for c in wanted])


def normalize(records: DataFrame, entity: str, columns: list[str] | None = None) -> DataFrame:
    """The typed table of ``entity``: one row per parseable id, its latest version."""
    if "raw_data" in (columns or []):
        return _normalize_whole(records, entity, columns)
    rows = versioned(records, entity, columns)
    rows = rows.where(F.col("id").isNotNull())
    wanted = [c for c in rows.columns if c != ORDER_COL]
    return latest_versions(rows, "id", ORDER_COL).select(*wanted)


def _normalize_whole(records: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """The same table with every source field in it.

    A typed row that keeps its record holds each value twice, so the version is
    chosen among the records and only the chosen ones are typed.
    """
    spec = entity_columns(records, entity)
    order = landing_order(order_micros(F.col(MODIFIED_FIELD[entity]))).alias(ORDER_COL)
    rows = records.select(spec["id"].alias(KEY_COL), order, *source_fields(records)).where(F.col(KEY_COL).isNotNull())
    typed = spec | {"id": F.col(KEY_COL)}
    wanted = columns if "id" in columns else ["id", *columns]
    return latest_versions(rows, KEY_COL).select(*[typed[c].alias(c) for c in wanted])


def load_entity(spark: SparkSession, root: str, entity: str, columns: list[str] | None = None) -> DataFrame:
    """Read and normalize one entity from the landed tables below ``root``."""
    return normalize(read_records(spark, root, entity), entity, columns)


# --- (spark, root) jobs publishing the typed tables -------------------------------------


def normalize_deals(spark: SparkSession, root: str) -> DataFrame:
    """Typed deals, one row per deal in its latest version."""
    return load_entity(spark, root, "deal")


def normalize_activities(spark: SparkSession, root: str) -> DataFrame:
    """Typed activities, one row per activity in its latest version."""
    return load_entity(spark, root, "activity")


def normalize_companies(spark: SparkSession, root: str) -> DataFrame:
    """Typed companies, one row per company in its latest version."""
    return load_entity(spark, root, "company")


def normalize_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Typed contacts, one row per contact in its latest version."""
    return load_entity(spark, root, "contact")
