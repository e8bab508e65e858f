"""Per-deal features and reports on small hand-built landed tables."""

import datetime as dt

import pytest

from crmlake.plans import patterns, reports
from tests.landing import landing, write_root


def deal(i, id_, stage="P", created="2024-01-01T10:00:00+03:00", close="", assigned="7", amount="100.00", **kw):
    row = {"ID": str(id_), "TITLE": f"Deal {id_}", "STAGE_ID": "NEW", "STAGE_SEMANTIC_ID": stage,
           "DATE_CREATE": created, "DATE_MODIFY": created, "CLOSEDATE": close, "ASSIGNED_BY_ID": assigned,
           "OPPORTUNITY": amount, "CATEGORY_ID": "0"}
    row.update(kw)
    row.update(landing(i))
    return row


def act(i, id_, owner, created, type_="2", duration="0", owner_type="2", direction="1"):
    row = {"ID": str(id_), "OWNER_ID": str(owner), "OWNER_TYPE_ID": owner_type, "TYPE_ID": type_,
           "CREATED": created, "LAST_UPDATED": created, "RESPONSIBLE_ID": "7", "PROVIDER_ID": "VOXIMPLANT",
           "RESULT_VALUE": duration, "DIRECTION": direction}
    row.update(landing(i))
    return row


@pytest.fixture(scope="module")
def root(spark, data_dir):
    deals = [
        deal(0, 1, "S", created="2024-01-01T23:00:00", close="2024-01-02T01:00:00"),
        deal(1, 2, "F", created="2024-01-03T00:00:00", close="2024-01-01T12:00:00"),
        deal(2, 3, "F"), deal(3, 4, "P"),
        # made-up odd rows: an unparseable id and an older late version of deal 4
        deal(4, "x1", "S"), deal(5, 4, "S", created="2023-01-01T00:00:00"),
    ]
    acts = [
        act(0, 10, 1, "2024-01-05T10:00:00", duration="0"),
        act(1, 11, 1, "2024-01-05T18:00:00", duration="5"),
        act(2, 12, 2, "2024-01-05T18:00:00", owner_type="3"),  # a contact's activity; deal 2 has none
    ]
    return write_root(spark, data_dir, {"deal_records": deals, "activity_records": acts})


def by_id(df, key="deal_id"):
    return {r[key]: r for r in df.collect()}


def test_canonical_features(spark, root):
    p = by_id(patterns.deal_patterns(spark, root))
    assert set(p) == {1, 2, 3, 4}
    one = p[1]
    assert (one.total_activities, one.calls_count, one.touches_count, one.total_call_duration) == (2, 2, 1, 5)
    assert one.avg_call_duration == 3  # 2.5 rounds half away from zero
    assert one.days_to_close == 0 and one.deal_duration_seconds == 7200
    two = p[2]
    assert two.total_activities == 0 and two.total_call_duration is None and two.days_to_close == -1


def test_basic_features_count_rows(spark, root):
    b = by_id(patterns.deal_patterns_basic(spark, root))
    assert set(b) == {1}
    assert b[1].touches_count == 2 and b[1].avg_call_duration == 5.0


def test_win_rates(spark, root):
    share = by_id(reports.manager_win_share(spark, root), "assigned_by_id")
    # deals: 1 won, 2 lost, deal 4 open (its late older version does not win)
    assert (share[7].total, share[7].won, share[7].lost) == (4, 1, 2)
    assert share[7].win_share == 25.0


def test_longest_silence_needs_two_activities(spark, root):
    s = by_id(patterns.longest_silence(spark, root))
    assert s[1].longest_silence_days == 0 and s[3].longest_silence_days is None
    assert s[3].has_long_pause is False


def test_stale_deals_cutoff(spark, data_dir):
    as_of = "2026-01-01T00:00:00"
    deals = [deal(i, i + 1, "P") for i in range(3)]
    acts = [
        act(0, 1, 1, "2025-12-25T00:00:00"),  # exactly 7 days before: not stale
        act(1, 2, 2, "2025-12-24T00:00:00"),  # 8 days before: stale
    ]
    root = write_root(spark, data_dir, {"deal_records": deals, "activity_records": acts})
    got = [(r.id, r.days_no_contact) for r in reports.stale_deals(spark, root, dt.datetime(2026, 1, 1)).collect()]
    assert got == [(2, 8)] and as_of


def test_gaps_and_replies_across_days(spark, data_dir):
    deals = [deal(0, 1, "P", created="2024-01-01T00:00:00")]
    acts = [
        act(0, 1, 1, "2024-01-01T23:00:00", direction="2"),   # incoming late in the evening
        act(1, 2, 1, "2024-01-02T01:00:00", direction="2"),   # incoming after midnight
        act(2, 3, 1, "2024-01-03T09:00:00", direction="1"),   # the reply, two days on
        act(3, 4, 1, "2024-01-12T09:00:00", direction="1"),   # nine days of silence before it
    ]
    root = write_root(spark, data_dir, {"deal_records": deals, "activity_records": acts})
    silence = patterns.longest_silence(spark, root).first()
    assert silence.longest_silence_days == 9 and silence.has_long_pause
    reply = patterns.response_time(spark, root).first()
    waits = [(dt.datetime(2024, 1, 3, 9) - dt.datetime(2024, 1, 1, 23)).total_seconds(),
             (dt.datetime(2024, 1, 3, 9) - dt.datetime(2024, 1, 2, 1)).total_seconds()]
    assert reply.answered == 2 and reply.avg_response_seconds == sum(waits) / 2
    first = patterns.first_contact(spark, root).first()
    assert first.first_contact_seconds == 23 * 3600 and first.first_call_seconds == 23 * 3600
