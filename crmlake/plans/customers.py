"""Customers across contacts, leads and companies: duplicates, and everything known about a company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.clean import strip
from crmlake.operators.components import components
from crmlake.plans.entities import FULL_COLUMNS
from crmlake.plans.reference_sql import _ALL, _COMPANY_STUBS
from crmlake.plans.warehouse import Warehouse
from crmlake.session import saved
from crmlake.sources.store import TableStore

CONTACT, LEAD = "contact", "lead"
#: Digits at the end of a phone number that tell customers apart, whatever the country code looks like.
PHONE_DIGITS = 10
#: Owner type codes of activities.
LEAD_OWNER, DEAL_OWNER, CONTACT_OWNER, COMPANY_OWNER = 1, 2, 3, 4


def same_customers(members: DataFrame) -> DataFrame:
    """Group members (``entity``, ``id``, ``email``, ``phone``) that share an email or a phone number.

    Matches of any kind chain. Every member is linked to the first one with the
    same value, not to all others, so a number shared by thousands costs thousands
    of links. Returns each member with its group's first member and size.
    """
    node = F.struct("entity", "id")
    email = F.nullif(F.lower(strip("email")), F.lit(""))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    members = saved(members.select("entity", "id", node.alias("node"), email.alias("email"), phone.alias("phone")))
    values = F.explode(F.array(F.concat(F.lit("email "), "email"), F.concat(F.lit("phone "), "phone"))).alias("value")
    shared = members.select("node", values).where("value is not null")
    firsts = shared.groupBy("value").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = shared.join(firsts, "value").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = components(links).withColumnsRenamed({"a": "node", "b": "first"})
    grouped = members.join(groups, "node", "left").select("entity", "id", F.coalesce("first", "node").alias("first"))
    sizes = grouped.groupBy("first").agg(F.count("*").alias("members"))
    return grouped.join(sizes, "first").select("entity", "id", F.col("first.entity").alias("customer_entity"), F.col("first.id").alias("customer_id"), "members")


def duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Contacts and leads that are the same customer by shared email or phone; contacts come first in a group."""
    wh = Warehouse.open(spark, root)
    columns = ["id", "email", "phone"]
    contacts = wh.contacts(columns).select(F.lit(CONTACT).alias("entity"), *columns)
    return same_customers(contacts.unionByName(wh.leads().select(F.lit(LEAD).alias("entity"), *columns)))


def _first_filled(column: str) -> Column:
    """The value of a group's first member that has one, contacts before leads."""
    filled = F.length(strip(column)) > 0
    return F.min_by(column, F.when(filled, F.struct("entity", "id"))).alias(column)


def move_deals(deals: DataFrame, became: DataFrame) -> DataFrame:
    """Deals that point to the merged customers, named by ``customer_entity`` and ``customer_id``.

    A deal goes with its contact or, if that is unknown, with its lead. A lead that
    became a contact is no longer referred to; unknown contacts and leads stay.
    """
    contacts = became.where(F.col("entity") == CONTACT).select(F.col("id").alias("contact_id"), F.col("customer_id").alias("_contact"))
    leads = became.where(F.col("entity") == LEAD).select(F.col("id").alias("lead_id"), F.col("customer_entity").alias("_kind"), F.col("customer_id").alias("_lead"))
    entity = F.when(F.col("_contact").isNotNull(), CONTACT).otherwise(F.col("_kind"))
    rows = deals.drop("customer_entity", "customer_id").join(contacts, "contact_id", "left").join(leads, "lead_id", "left")
    rows = rows.withColumns({"customer_entity": entity, "customer_id": F.coalesce("_contact", "_lead")})
    return rows.withColumns({
        "contact_id": F.when(F.col("customer_entity") == CONTACT, F.col("customer_id")).otherwise(F.col("contact_id")),
        "lead_id": F.when(F.col("_kind").isNull() | (F.col("_kind") == LEAD), F.coalesce("_lead", "lead_id")),
    }).drop("_contact", "_kind", "_lead")


def move_activities(activities: DataFrame, became: DataFrame) -> DataFrame:
    """Activities whose owning contact or lead is the merged customer; other owners stay."""
    def code(entity: str) -> Column:
        return F.when(F.col(entity) == CONTACT, CONTACT_OWNER).otherwise(LEAD_OWNER).cast("bigint")

    owners = became.select(code("entity").alias("owner_type_id"), F.col("id").alias("owner_id"), code("customer_entity").alias("_type"), F.col("customer_id").alias("_id"))
    rows = activities.join(owners, ["owner_type_id", "owner_id"], "left")
    return rows.withColumns({"owner_type_id": F.coalesce("_type", "owner_type_id"), "owner_id": F.coalesce("_id", "owner_id")}).drop("_type", "_id")


def merge(members: DataFrame, deals: DataFrame, activities: DataFrame, store: TableStore) -> DataFrame:
    """Merge ``members`` (``entity``, ``id``, ``name``, ``email``, ``phone``) that are one customer.

    Writes ``customers``, which customer each member became (``customer_members``),
    and ``deals`` and ``activities`` that point to the customers. Merging what was
    written changes nothing. Returns the customers with their deals and activities counted.
    """
    became = store.write(same_customers(members), "customer_members")
    key = ["customer_entity", "customer_id"]
    merged = members.join(became, ["entity", "id"]).groupBy(*key).agg(F.first("members").alias("members"), *map(_first_filled, ("name", "email", "phone")))
    deals = store.write(move_deals(deals, became), "deals", sort_key="id")
    activities = store.write(move_activities(activities, became), "activities", sort_key="id")
    sold = deals.where("customer_id is not null").groupBy(*key).agg(F.count("*").alias("deals"))
    owner = F.when(F.col("owner_type_id") == CONTACT_OWNER, CONTACT).when(F.col("owner_type_id") == LEAD_OWNER, LEAD)
    touched = activities.groupBy(owner.alias("customer_entity"), F.col("owner_id").alias("customer_id")).agg(F.count("*").alias("activities"))
    merged = merged.join(sold, key, "left").join(touched, key, "left")
    return store.write(merged.fillna(0, ["deals", "activities"]), "customers", sort_key="customer_id")


def merge_customers(spark: SparkSession, root: str) -> DataFrame:
    """One record for every customer known as several contacts or leads, with the deals and activities of all of them."""
    wh = Warehouse.open(spark, root)
    contacts = wh.contacts(["id", "full_name", "email", "phone"]).select(F.lit(CONTACT).alias("entity"), "id", F.col("full_name").alias("name"), "email", "phone")
    parts = [F.when(F.length(strip(c)) > 0, F.col(c)) for c in ("name", "last_name")]
    leads = wh.leads().select(F.lit(LEAD).alias("entity"), "id", F.concat_ws(" ", *parts).alias("name"), "email", "phone")
    return merge(contacts.unionByName(leads), wh.deals(FULL_COLUMNS["deal"]), wh.activities(FULL_COLUMNS["activity"]), TableStore(spark, name="customers"))


def company_overview(spark: SparkSession, root: str) -> DataFrame:
    """Everything known about each company in one row: contacts, deals, revenue and all communication with it.

    Activities are counted per owner first. An owner belongs to one company at
    most, so each activity counts once.
    """
    wh = Warehouse.open(spark, root)
    contacts = wh.contacts(["id", "company_id"]).where("company_id is not null")
    deals = wh.deals(["id", "company_id", "stage_semantic_id", "opportunity"]).where("company_id is not null")
    companies = wh.companies_with_stubs(["id", "title"])
    owners = companies.select(F.lit(COMPANY_OWNER).alias("owner_type_id"), F.col("id").alias("owner_id"), F.col("id").alias("company_id"))
    for code, owned in ((CONTACT_OWNER, contacts), (DEAL_OWNER, deals)):
        owners = owners.unionByName(owned.select(F.lit(code).alias("owner_type_id"), F.col("id").alias("owner_id"), "company_id"))
    touched = wh.activities(["owner_type_id", "owner_id", "created"]).groupBy("owner_type_id", "owner_id").agg(F.count("*").alias("activities"), F.max("created").alias("last_activity_date"))
    activities = touched.join(owners, ["owner_type_id", "owner_id"]).groupBy("company_id").agg(F.sum("activities").alias("activities"), F.max("last_activity_date").alias("last_activity_date"))
    won, still_open = F.col("stage_semantic_id") == "S", F.col("stage_semantic_id") == "P"
    sold = deals.groupBy("company_id").agg(
        F.count("*").alias("deals"), F.count_if(won).alias("won_deals"),
        *(F.sum(F.when(state, F.col("opportunity"))).cast("decimal(28,2)").alias(name) for name, state in (("won_amount", won), ("open_amount", still_open))),
    )
    found = companies.withColumnRenamed("id", "company_id")
    for part in (contacts.groupBy("company_id").agg(F.count("*").alias("contacts")), sold, activities):
        found = found.join(part, "company_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("contacts", "deals", "won_deals", "activities")}
    return found.withColumns(counts).select(F.col("company_id").alias("id"), "title", "contacts", "deals", "won_deals", "won_amount", "open_amount", "activities", "last_activity_date")


COMPANY_OVERVIEW = f"""WITH {_ALL}, {_COMPANY_STUBS},
c AS (SELECT id, title FROM companies UNION ALL SELECT id, 'Company ' || CAST(id AS VARCHAR) FROM cstubs),
a AS (SELECT coalesce(k.company_id, d.company_id, CASE WHEN a.owner_type_id = 4 THEN a.owner_id END) AS company_id, a.created FROM activities a
  LEFT JOIN contacts k ON a.owner_type_id = 3 AND a.owner_id = k.id LEFT JOIN deals d ON a.owner_type_id = 2 AND a.owner_id = d.id)
SELECT c.id, c.title, (SELECT count(*) FROM contacts k WHERE k.company_id = c.id) AS contacts,
  (SELECT count(*) FROM deals d WHERE d.company_id = c.id) AS deals,
  (SELECT count(*) FROM deals d WHERE d.company_id = c.id AND stage_semantic_id = 'S') AS won_deals,
  (SELECT sum(opportunity) FROM deals d WHERE d.company_id = c.id AND stage_semantic_id = 'S') AS won_amount,
  (SELECT sum(opportunity) FROM deals d WHERE d.company_id = c.id AND stage_semantic_id = 'P') AS open_amount,
  (SELECT count(*) FROM a WHERE a.company_id = c.id) AS activities,
  (SELECT max(created) FROM a WHERE a.company_id = c.id) AS last_activity_date
FROM c"""
