"""Deal versions, run counts, customers, advice and purges: hand-worked rows, and the given tables against reference SQL."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from crmlake.plans import advice, customers, history, purge
from crmlake.sources.store import TableStore
from tests.compare import duck, duck_rows, spark_rows
from tests.landing import landing, write_root

JOBS = [(history.deal_history, history.DEAL_HISTORY), (history.run_counters, history.RUN_COUNTERS),
        (customers.company_overview, customers.COMPANY_OVERVIEW), (advice.next_touch, advice.NEXT_TOUCH)]


@pytest.mark.parametrize("job, sql", JOBS)
def test_reference_sql(spark, data_dir, job, sql):
    df = job(spark, f"{data_dir}/sf0.01")
    assert spark_rows(df) == duck_rows(duck(f"{data_dir}/sf0.01"), sql, df.columns)


def test_versions_and_counts(spark, data_dir):
    landed = [("1", "2025-01-02T00:00:00+03:00", "NEW", "a"), ("1", "2025-01-01T23:00:00Z", "LATE", "b"), ("1", "2025-01-01T00:00:00", "OLD", "b"),
              ("1", "junk", "ODD", "c"), ("x", "2025-01-01", "BAD", "c"), ("2", "2025-01-05", "NEW", "c")]
    rows = [{"ID": i, "DATE_MODIFY": m, "STAGE_ID": s, **landing(n, run)} for n, (i, m, s, run) in enumerate(landed)]
    root = write_root(spark, data_dir, {"deal_records": [*rows, rows[0]]})
    states = history.deal_history(spark, root).where("id = 1").orderBy("version").collect()
    at = [None, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 2, 2)]
    assert [(r.version, r.valid_from, r.valid_to, r.stage_id) for r in states] == list(zip(range(1, 5), at, [*at[1:], None], ["ODD", "OLD", "NEW", "LATE"]))
    counts = {r.run_id: tuple(r)[2:] for r in history.run_counters(spark, root).collect()}
    assert counts == {"a": (1, 0, 0, 0), "b": (0, 1, 0, 0), "c": (1, 0, 1, 1)}


def test_customers_share_an_email_or_phone_in_chains(spark):
    rng = random.Random(1)
    # Made-up members: many share one number, others form chains.
    rows = [("contact", i, None, "8 (495) 000-00-00") for i in range(100, 400)]
    rows += [(rng.choice(["contact", "lead"]), 1000 + i, f" User{rng.randrange(150)}@x.ru" if i % 3 else " ", f"+7 900 {rng.randrange(10**6, 10**6 + 150)}") for i in range(300)]
    rows += [("lead", 100, "A@b.c", "7 495 0000000"), ("lead", 5, "a@B.c ", "12345"), ("contact", 7, None, "12345"), ("contact", 8, "", None)]
    near = {}
    for entity, i, email, phone in rows:
        digits = "".join(c for c in phone or "" if c.isdigit())
        for value in ((email or "").strip().lower(), digits[-10:] if len(digits) >= 10 else ""):
            if value:
                near.setdefault(value, []).append((entity, i))
    group = {(entity, i): (entity, i) for entity, i, _, _ in rows}
    moved = True
    while moved:
        moved = False
        for nodes in near.values():
            first = min(group[n] for n in nodes)
            for n in nodes:
                moved |= group[n] != first
                group[n] = first
    sizes = {first: sum(g == first for g in group.values()) for first in group.values()}
    found = customers.same_customers(spark.createDataFrame(rows, "entity string, id long, email string, phone string")).collect()
    assert {(r.entity, r.id): ((r.customer_entity, r.customer_id), r.members) for r in found} == {n: (g, sizes[g]) for n, g in group.items()}
    assert len(found) == len(rows) and group["lead", 5] == ("contact", 100)


def test_merged_customers_take_deals_and_activities_along(spark):
    # Made-up customers: contacts 1 and 2 and lead 1 are one, leads 5 and 6 another, contact 9 and lead 9 stand alone.
    members = [("contact", 2, "Second", "a@x.ru", "8 900 000-00-01"), ("contact", 1, " ", "A@x.ru", None), ("lead", 1, "Lead", None, "+7 900 000 00 01"),
               ("lead", 6, "Six", "six@x.ru", None), ("lead", 5, None, " SIX@x.ru", ""), ("contact", 9, "Alone", None, None), ("lead", 9, None, None, None)]
    deals = [(1, 2, None), (2, 77, 1), (3, None, 6), (4, 9, 1), (5, 9, 6), (6, 77, 88), (7, None, None)]
    activities = [(1, 3, 2), (2, 1, 1), (3, 1, 6), (4, 2, 2), (5, 3, 77), (6, None, None), (7, 3, 9)]
    tables = [spark.createDataFrame(members, "entity string, id long, name string, email string, phone string"),
              spark.createDataFrame(deals, "id long, contact_id long, lead_id long"), spark.createDataFrame(activities, "id long, owner_type_id long, owner_id long")]
    store = TableStore(spark, name="test")
    merged = customers.merge(*tables, store)
    assert {tuple(r) for r in merged.collect()} == {
        ("contact", 1, 3, "Second", "A@x.ru", "8 900 000-00-01", 2, 2), ("lead", 5, 2, "Six", " SIX@x.ru", None, 1, 1),
        ("contact", 9, 1, "Alone", None, None, 2, 1), ("lead", 9, 1, None, None, None, 0, 0)}
    moved = store.read("deals").select("id", "contact_id", "lead_id").orderBy("id").collect()
    assert [tuple(r) for r in moved] == [(1, 1, None), (2, 1, None), (3, None, 5), (4, 9, None), (5, 9, 5), (6, 77, 88), (7, None, None)]
    assert [tuple(r) for r in store.read("activities").select("id", "owner_type_id", "owner_id").orderBy("id").collect()] == [
        (1, 3, 1), (2, 3, 1), (3, 1, 5), (4, 2, 2), (5, 3, 77), (6, None, None), (7, 3, 9)]
    again = TableStore(spark, name="test")
    written = merged.select(F.col("customer_entity").alias("entity"), F.col("customer_id").alias("id"), "name", "email", "phone")
    second = customers.merge(written, store.read("deals"), store.read("activities"), again)
    assert {tuple(r) for r in second.drop("members").collect()} == {tuple(r) for r in merged.drop("members").collect()}
    for table in ("deals", "activities"):
        columns = store.read(table).columns
        assert again.read(table).select(columns).exceptAll(store.read(table)).count() == 0


def test_merging_keeps_every_deal_and_activity(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    merged = customers.merge_customers(spark, root)
    store = TableStore(spark, merged.inputFiles()[0].rsplit("/", 2)[0])
    for table, plain in (("deals", "deal_records"), ("activities", "activity_records")):
        landed = spark.read.parquet(f"{root}/{plain}.parquet").select(F.expr("try_cast(ID as bigint)").alias("id")).dropna().distinct()
        assert store.read(table).count() == store.read(table).select("id").distinct().count() == landed.count()
    groups = customers.duplicate_customers(spark, root).select("customer_entity", "customer_id", "members").distinct()
    assert merged.select(groups.columns).exceptAll(groups).count() == groups.exceptAll(merged.select(groups.columns)).count() == 0
    assert merged.agg(F.sum("deals")).first()[0] == store.read("deals").where("customer_id is not null").count() > 0


def test_gone_deals_are_purged_once(spark, data_dir):
    def page(n: int, deal: int, body: str) -> dict:
        return {"entity": "deal_detail", "params": f'{{"id": {deal}}}', "body": body, **landing(n, f"r{n}")}

    missing, other = '{"error": "NOT_FOUND"}', '{"error": "LIMIT"}'
    pages = [page(1, 1, missing), page(1, 1, missing), page(2, 2, missing), page(3, 2, '{"result": {"ID": "2"}}'), page(4, 3, other), page(5, 4, missing), page(6, 5, missing)]
    root = write_root(spark, data_dir, {"crm_pages": pages, "deal_records": [{"ID": str(i), **landing(n)} for i, n in ((1, 0), (2, 0), (3, 0), (4, 9))]})
    tables = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in ("crm_pages", "deal_records")}
    gone = purge.gone_deals(tables["crm_pages"], tables["deal_records"])
    before = TableStore(spark, name="test")
    before.write(spark.range(1, 5), "deals")
    before.write(spark.range(1, 5).select(F.col("id").alias("deal_id")), "deal_patterns")
    before.write(spark.createDataFrame([(2, 1), (2, 1), (3, 1), (2, 2)], "owner_type_id long, owner_id long"), "activities")
    after, report = purge.purge(before, gone)
    assert [tuple(r) for r in report.collect()] == [(1, pages[0]["landed_at"], 2)]
    assert sorted(r.id for r in after.read("deals").collect()) == [2, 3, 4] == sorted(r.deal_id for r in after.read("deal_patterns").collect())
    assert after.read("activities").count() == 4
    assert purge.purge(after, gone)[1].count() == 0
