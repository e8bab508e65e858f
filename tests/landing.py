"""Build small landed tables for tests: given rows, every other column NULL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

TABLES = ["company_records", "contact_records", "deal_records", "activity_records", "call_transcripts",
          "crm_pages", "run_events", "phrase_lexicon"]


def landing(i: int, run: str = "full-20251001T0000", landed: dt.datetime | None = None) -> dict:
    """Landing columns of the i-th landed row of a run."""
    return {
        "run_id": run, "shard": 0, "page_start": (i // 50) * 50, "page_pos": i % 50, "total": None,
        "landed_at": landed or dt.datetime(2025, 10, 1, 0, 0, 0) + dt.timedelta(seconds=i),
    }


def write_root(spark: SparkSession, data_dir: str, tables: dict[str, list[dict]]) -> str:
    """A folder holding the given tables (schemas from the sf0.001 tables); missing tables are empty."""
    root = tempfile.mkdtemp(prefix="landed-")
    for name in TABLES:
        schema = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).schema
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
