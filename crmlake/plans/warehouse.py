"""The warehouse as a set of lazily built DataFrames over one landing folder.

``Warehouse`` wires the typed tables (companies, contacts, deals,
activities, leads, managers, dictionaries) and their placeholder rows.
Nothing is computed until an action runs; each table request may name the
columns it needs so the scan reads only those source fields.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators.stubs import missing_parents, stub_rows, with_stubs
from crmlake.plans import dictionaries as D
from crmlake.plans.entities import load_entity, normalize
from crmlake.sources.landed import RECORD_TABLES, read_table
from crmlake.sources.pages import read_pages
from crmlake.sources.store import path_exists

# Table written last by a warehouse load; its presence marks a folder as a written warehouse.
WRITTEN_MARKER = "activities"

# Written table of each entity.
TABLE_OF = {"company": "companies", "contact": "contacts", "deal": "deals", "activity": "activities"}

# Manager id columns of each typed table.
MANAGER_REFS = {
    "company": ["assigned_by_id", "created_by_id"],
    "contact": ["assigned_by_id", "created_by_id"],
    "deal": ["assigned_by_id", "created_by_id", "modify_by_id"],
    "activity": ["responsible_id", "author_id", "editor_id"],
}


def placeholders(table: str, ids: DataFrame) -> DataFrame:
    """Placeholder rows of a parent table for the given ids."""
    number = F.col("id").cast("string")
    columns = {
        "managers": {
            "name": F.concat(F.lit("User "), number),
            "last_name": F.lit(None).cast("string"),
            "active": F.lit(True),
            "is_admin": F.lit(False),
        },
        "companies": {"title": F.concat(F.lit("Company "), number)},
        "contacts": {"name": F.concat(F.lit("Contact "), number), "full_name": F.lit(None).cast("string")},
    }
    return stub_rows(ids, {**columns[table], "is_stub": F.lit(True)})


class Warehouse:
    """Typed tables and placeholders derived from the landed tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @staticmethod
    def open(spark: SparkSession, root: str) -> "Warehouse":
        """The warehouse of a folder: written tables if it holds a load's output, else landed exports."""
        if path_exists(spark, f"{root.rstrip('/')}/{WRITTEN_MARKER}/_SUCCESS"):
            return MaterializedWarehouse(spark, root)
        return Warehouse(spark, root)

    # -- typed tables ----------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def entity(self, entity: str, columns: list[str] | None = None) -> DataFrame:
        """The typed table of ``entity``; naming ``columns`` prunes the scan to their source fields."""
        return self._normalized(entity, columns)

    def _normalized(self, entity: str, columns: list[str] | None) -> DataFrame:
        return load_entity(self.spark, self.root, entity, columns)

    def deals(self, columns: list[str] | None = None) -> DataFrame:
        return self.entity("deal", columns)

    def activities(self, columns: list[str] | None = None) -> DataFrame:
        return self.entity("activity", columns)

    def companies(self, columns: list[str] | None = None) -> DataFrame:
        return self.entity("company", columns)

    def contacts(self, columns: list[str] | None = None) -> DataFrame:
        return self.entity("contact", columns)

    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.root)

    def users(self) -> DataFrame:
        return D.managers(self.pages())

    def leads(self) -> DataFrame:
        return D.leads(self.pages())

    def categories(self) -> DataFrame:
        return D.categories(self.pages())

    def stages(self) -> DataFrame:
        pages = self.pages()
        return D.stages(pages, D.categories(pages))

    # -- placeholders ----------------------------------------------------------------
    def manager_refs(self) -> list[tuple[DataFrame, list[str]]]:
        return [(self.entity(entity, cols), cols) for entity, cols in MANAGER_REFS.items()]

    def manager_stubs(self) -> DataFrame:
        return placeholders("managers", missing_parents(self.manager_refs(), self.users()))

    def company_stubs(self) -> DataFrame:
        refs = [(self.contacts(["company_id"]), "company_id"), (self.deals(["company_id"]), "company_id")]
        return placeholders("companies", missing_parents(refs, self.companies(["id"])))

    def contact_stubs(self) -> DataFrame:
        refs = [(self.deals(["contact_id"]), "contact_id")]
        return placeholders("contacts", missing_parents(refs, self.contacts(["id"])))

    def managers(self) -> DataFrame:
        """Staff list plus placeholder managers for every unknown referenced id."""
        return with_stubs(self.users(), self.manager_stubs(), stubs_are_missing=True)

    def companies_with_stubs(self, columns: list[str] | None = None) -> DataFrame:
        return with_stubs(self.companies(columns), self.company_stubs(), stubs_are_missing=True)

    def contacts_with_stubs(self, columns: list[str] | None = None) -> DataFrame:
        return with_stubs(self.contacts(columns), self.contact_stubs(), stubs_are_missing=True)


class FilteredWarehouse(Warehouse):
    """The warehouse built from a subset of the landed rows.

    ``keep(df, table_name)`` filters each landed table (records, pages,
    transcripts) before anything is derived from it, e.g. rows landed
    before a moment, or versions modified up to a moment.
    """

    def __init__(self, spark: SparkSession, root: str, keep: Callable[[DataFrame, str], DataFrame]):
        super().__init__(spark, root)
        self.keep = keep

    def table(self, name: str) -> DataFrame:
        return self.keep(super().table(name), name)

    def _normalized(self, entity: str, columns: list[str] | None) -> DataFrame:
        return normalize(self.table(RECORD_TABLES[entity]), entity, columns)

    def pages(self) -> DataFrame:
        return self.keep(super().pages(), "crm_pages")


class MaterializedWarehouse(Warehouse):
    """Typed tables and placeholders read from a written warehouse (the output of a load).

    Repeated reporting at scale reads these tables instead of choosing
    versions from the landed exports again; placeholders are the rows
    flagged ``is_stub``.
    """

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}")

    def _normalized(self, entity: str, columns: list[str] | None) -> DataFrame:
        df = self.read(TABLE_OF[entity])
        if "is_stub" in df.columns:
            df = df.where(~F.col("is_stub"))
        return df.select(*columns) if columns else df

    def pages(self) -> DataFrame:
        raise ValueError("a written warehouse holds no response pages")

    def users(self) -> DataFrame:
        return self.read("managers").where(~F.col("is_stub"))

    def leads(self) -> DataFrame:
        return self.read("leads")

    def categories(self) -> DataFrame:
        return self.read("deal_categories")

    def stages(self) -> DataFrame:
        return self.read("deal_stages")

    def manager_stubs(self) -> DataFrame:
        return self.read("managers").where(F.col("is_stub"))

    def company_stubs(self) -> DataFrame:
        return self.read("companies").where(F.col("is_stub"))

    def contact_stubs(self) -> DataFrame:
        return self.read("contacts").where(F.col("is_stub"))

    def managers(self) -> DataFrame:
        return self.read("managers")

    def companies_with_stubs(self, columns: list[str] | None = None) -> DataFrame:
        df = self.read("companies")
        return df.select(*columns) if columns else df

    def contacts_with_stubs(self, columns: list[str] | None = None) -> DataFrame:
        df = self.read("contacts")
        return df.select(*columns) if columns else df
