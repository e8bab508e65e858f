"""Reference SQL (DuckDB dialect) stating what core queries return.

Each constant is one self-contained query over the landed tables
registered as views under their names.  The cleaning rules are written
independently of the Spark expressions (regex extraction of the
wall-clock part instead of casts, truncation through ``trunc``), so a
mistake in one is caught by the other.  Tests compare the Spark queries
with these statements.
"""

from __future__ import annotations

import re

NUM = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?))?(Z|[+-]\d{2}(?::?\d{2})?)?$"


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{NUM}') THEN TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS BIGINT) END)"


def _ref(c: str) -> str:
    return f"(CASE WHEN {_int(c)} <> 0 THEN {_int(c)} END)"


def _amount(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{NUM}') THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END)"


def _ts(c: str) -> str:
    local = (f"regexp_extract({c}, '{ISO}', 1) || coalesce(' ' || nullif(regexp_extract({c}, '{ISO}', 2), ''), '')")
    return f"(CASE WHEN regexp_matches({c}, '{ISO}') THEN TRY_CAST({local} AS TIMESTAMP) END)"


def _offset_minutes(c: str) -> str:
    off = f"regexp_extract({c}, '{ISO}', 3)"
    return (
        f"(CASE WHEN {off} = '' THEN 180 WHEN {off} = 'Z' THEN 0 ELSE "
        f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr(replace({off}, ':', ''), 2, 2) AS INTEGER) * 60 + "
        f"coalesce(TRY_CAST(nullif(substr(replace({off}, ':', ''), 4, 2), '') AS INTEGER), 0)) END)"
    )


def _instant(c: str) -> str:
    return f"(epoch_us({_ts(c)}) - CAST({_offset_minutes(c)} AS BIGINT) * 60000000)"


def _flag(c: str) -> str:
    return f"coalesce(upper({c}) IN ('Y', 'YES', 'TRUE', '1'), false)"


def _text(c: str) -> str:
    return f"nullif({c}, '')"


def _latest(table: str, modified: str, select: str) -> str:
    """Latest version per parseable id: greatest instant (unparseable earliest), then landing."""
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT {select},
             row_number() OVER (PARTITION BY {_int('ID')}
               ORDER BY coalesce({_instant(modified)}, -9223372036854775807) DESC, landed_at DESC,
                        run_id DESC, shard DESC, page_start DESC, page_pos DESC) AS rn
      FROM {table} WHERE {_int('ID')} IS NOT NULL
    ) WHERE rn = 1"""


DEALS_SELECT = f"""
  {_int('ID')} AS id, {_text('TITLE')} AS title, {_text('TYPE_ID')} AS type_id, {_text('STAGE_ID')} AS stage_id,
  {_text('STAGE_SEMANTIC_ID')} AS stage_semantic_id, {_int('CATEGORY_ID')} AS category_id,
  {_amount('OPPORTUNITY')} AS opportunity, coalesce({_text('CURRENCY_ID')}, 'RUB') AS currency_id,
  {_amount('TAX_VALUE')} AS tax_value, {_ts('BEGINDATE')} AS begindate, {_ts('CLOSEDATE')} AS closedate,
  {_ts('DATE_CREATE')} AS date_create, {_ts('DATE_MODIFY')} AS date_modify, {_flag('CLOSED')} AS closed,
  {_ref('COMPANY_ID')} AS company_id, {_ref('CONTACT_ID')} AS contact_id, {_ref('LEAD_ID')} AS lead_id,
  {_ref('ASSIGNED_BY_ID')} AS assigned_by_id, {_ref('CREATED_BY_ID')} AS created_by_id,
  {_ref('MODIFY_BY_ID')} AS modify_by_id, {_text('SOURCE_ID')} AS source_id, {_text('UTM_SOURCE')} AS utm_source,
  {_text('UTM_MEDIUM')} AS utm_medium, {_text('UTM_CAMPAIGN')} AS utm_campaign"""

ACTIVITIES_SELECT = f"""
  {_int('ID')} AS id, {_int('OWNER_TYPE_ID')} AS owner_type_id, {_ref('OWNER_ID')} AS owner_id,
  {_int('TYPE_ID')} AS type_id, {_text('PROVIDER_ID')} AS provider_id, {_int('DIRECTION')} AS direction,
  {_text('SUBJECT')} AS subject, {_text('DESCRIPTION')} AS description,
  {_int('DESCRIPTION_TYPE')} AS description_type, {_ts('CREATED')} AS created,
  {_ts('LAST_UPDATED')} AS last_updated, {_ts('START_TIME')} AS start_time, {_ts('END_TIME')} AS end_time,
  {_ts('DEADLINE')} AS deadline, {_ts('COMPLETED')} AS completed, {_flag('COMPLETED')} AS is_completed,
  (CASE WHEN PROVIDER_ID = 'VOXIMPLANT' THEN {_int('RESULT_VALUE')} END) AS call_duration,
  {_ref('RESPONSIBLE_ID')} AS responsible_id, {_ref('AUTHOR_ID')} AS author_id, {_ref('EDITOR_ID')} AS editor_id"""

COMPANIES_SELECT = f"""
  {_int('ID')} AS id, {_text('TITLE')} AS title, {_text('COMPANY_TYPE')} AS company_type,
  EMAIL[1].VALUE AS email, PHONE[1].VALUE AS phone,
  CASE WHEN WEB IS NOT NULL THEN CAST(to_json(WEB) AS VARCHAR) END AS web, {_text('ADDRESS')} AS address,
  {_ts('DATE_CREATE')} AS date_create, {_ts('DATE_MODIFY')} AS date_modify,
  {_ref('ASSIGNED_BY_ID')} AS assigned_by_id, {_ref('CREATED_BY_ID')} AS created_by_id, false AS is_stub"""

CONTACTS_SELECT = f"""
  {_int('ID')} AS id, {_text('NAME')} AS name, {_text('SECOND_NAME')} AS second_name,
  {_text('LAST_NAME')} AS last_name,
  nullif(concat_ws(' ', nullif(NAME, ''), nullif(SECOND_NAME, ''), nullif(LAST_NAME, '')), '') AS full_name,
  {_text('POST')} AS post, {_ref('COMPANY_ID')} AS company_id, EMAIL[1].VALUE AS email, PHONE[1].VALUE AS phone,
  CAST({_ts('BIRTHDATE')} AS DATE) AS birthdate, {_text('SOURCE_ID')} AS source_id,
  {_ts('DATE_CREATE')} AS date_create, {_ts('DATE_MODIFY')} AS date_modify,
  {_ref('ASSIGNED_BY_ID')} AS assigned_by_id, {_ref('CREATED_BY_ID')} AS created_by_id, false AS is_stub"""

# The typed tables, one row per deal / activity / company / contact in its latest version.
NORMALIZE_DEALS = _latest("deal_records", "DATE_MODIFY", DEALS_SELECT)
NORMALIZE_ACTIVITIES = _latest("activity_records", "LAST_UPDATED", ACTIVITIES_SELECT)
NORMALIZE_COMPANIES = _latest("company_records", "DATE_MODIFY", COMPANIES_SELECT)
NORMALIZE_CONTACTS = _latest("contact_records", "DATE_MODIFY", CONTACTS_SELECT)

_BASE = f"deals AS ({NORMALIZE_DEALS}), activities AS ({NORMALIZE_ACTIVITIES})"

_DA = """da AS (SELECT a.id AS activity_id, d.id AS deal_id, a.type_id, a.direction, a.created, a.call_duration,
                       d.stage_semantic_id
                FROM activities a JOIN deals d ON a.owner_type_id = 2 AND a.owner_id = d.id)"""

_PATTERNS = """p AS (
  SELECT d.id AS deal_id,
    CAST(count(da.activity_id) AS BIGINT) AS total_activities,
    CAST(count(*) FILTER (WHERE da.type_id = 2) AS BIGINT) AS calls_count,
    CAST(count(*) FILTER (WHERE da.type_id = 2 AND da.direction = 2) AS BIGINT) AS calls_incoming,
    CAST(count(*) FILTER (WHERE da.type_id = 2 AND da.direction = 1) AS BIGINT) AS calls_outgoing,
    CAST(count(*) FILTER (WHERE da.type_id = 4) AS BIGINT) AS emails_count,
    CAST(count(*) FILTER (WHERE da.type_id = 4 AND da.direction = 2) AS BIGINT) AS emails_incoming,
    CAST(count(*) FILTER (WHERE da.type_id = 4 AND da.direction = 1) AS BIGINT) AS emails_outgoing,
    CAST(count(*) FILTER (WHERE da.type_id = 1) AS BIGINT) AS meetings_count,
    CAST(count(*) FILTER (WHERE da.type_id = 3) AS BIGINT) AS tasks_count,
    CAST(sum(da.call_duration) FILTER (WHERE da.type_id = 2) AS BIGINT) AS total_call_duration,
    CAST(round(avg(CAST(da.call_duration AS DECIMAL(38,6))) FILTER (WHERE da.type_id = 2), 0) AS BIGINT)
      AS avg_call_duration,
    CAST(count(DISTINCT CAST(da.created AS DATE)) AS BIGINT) AS touches_count,
    max(da.created) AS last_activity_date,
    CASE WHEN any_value(d.closedate) IS NOT NULL
         THEN CAST(date_diff('second', any_value(d.date_create), any_value(d.closedate)) AS BIGINT) END
      AS deal_duration_seconds,
    CASE WHEN any_value(d.closedate) IS NOT NULL
         THEN CAST(trunc(date_diff('second', any_value(d.date_create), any_value(d.closedate)) / 86400) AS BIGINT) END
      AS days_to_close
  FROM deals d LEFT JOIN da ON da.deal_id = d.id
  GROUP BY d.id)"""

DEAL_ACTIVITIES = f"WITH {_BASE}, {_DA} SELECT * FROM da"

# Canonical per-deal features, one row per deal including deals without activities.
DEAL_PATTERNS = f"WITH {_BASE}, {_DA}, {_PATTERNS} SELECT * FROM p"

DEAL_PATTERNS_BASIC = f"""WITH {_BASE}, {_DA}
SELECT deal_id, CAST(count(*) AS BIGINT) AS touches_count,
  CAST(count(*) FILTER (WHERE type_id = 2) AS BIGINT) AS calls_count,
  CAST(count(*) FILTER (WHERE type_id = 4) AS BIGINT) AS emails_count,
  CAST(count(*) FILTER (WHERE type_id = 1) AS BIGINT) AS meetings_count,
  avg(call_duration) FILTER (WHERE call_duration <> 0) AS avg_call_duration,
  min(created) AS first_activity_date, max(created) AS last_activity_date
FROM da GROUP BY deal_id"""

PATTERN_EXTRAS = f"""WITH {_BASE}, {_DA}
SELECT d.id AS deal_id, CAST(count(da.activity_id) FILTER (WHERE da.type_id = 6) AS BIGINT) AS messages_count,
  CAST(max(da.call_duration) FILTER (WHERE da.type_id = 2) AS BIGINT) AS max_call_duration
FROM deals d LEFT JOIN da ON da.deal_id = d.id GROUP BY d.id"""

MANAGER_WIN_SHARE = f"""WITH {_BASE}
SELECT assigned_by_id, CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE stage_semantic_id = 'S') AS BIGINT) AS won,
  CAST(count(*) FILTER (WHERE stage_semantic_id = 'F') AS BIGINT) AS lost,
  100.0 * count(*) FILTER (WHERE stage_semantic_id = 'S') / count(*) AS win_share
FROM deals GROUP BY assigned_by_id"""

DEALS_BY_YEAR = f"""WITH {_BASE}
SELECT CAST(year(date_create) AS BIGINT) AS year, CAST(count(*) AS BIGINT) AS deals,
  CAST(sum(opportunity) AS DECIMAL(28,2)) AS amount
FROM deals GROUP BY 1"""

ACTIVITY_TYPE_COUNTS = f"""WITH {_BASE}
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE type_id = 2) AS BIGINT) AS calls,
  CAST(count(*) FILTER (WHERE type_id = 4) AS BIGINT) AS emails,
  CAST(count(*) FILTER (WHERE type_id = 1) AS BIGINT) AS meetings,
  CAST(count(*) FILTER (WHERE type_id = 3) AS BIGINT) AS tasks
FROM activities"""

CALL_HOUR_DURATION = f"""WITH {_BASE}
SELECT CAST(hour(created) AS BIGINT) AS hour, CAST(count(*) AS BIGINT) AS calls, avg(call_duration) / 60.0 AS avg_minutes
FROM activities WHERE type_id = 2 AND call_duration > 0 AND created IS NOT NULL GROUP BY 1"""

CALL_HOUR_SUCCESS = f"""WITH {_BASE}, {_DA}
SELECT CAST(hour(created) AS BIGINT) AS hour, CAST(count(*) AS BIGINT) AS calls,
  100.0 * count(*) FILTER (WHERE stage_semantic_id = 'S') / count(*) AS won_share
FROM da WHERE type_id = 2 AND created IS NOT NULL GROUP BY 1"""

WON_BY_TOUCHES = f"""WITH {_BASE}, {_DA}, {_PATTERNS}
SELECT p.touches_count, CAST(count(*) AS BIGINT) AS won_deals,
  CAST(round(avg(d.opportunity), 2) AS DECIMAL(18,2)) AS avg_amount
FROM deals d JOIN p ON p.deal_id = d.id WHERE d.stage_semantic_id = 'S' GROUP BY 1"""

WIN_RATE_BY_TOUCHES = f"""WITH {_BASE}, {_DA}, {_PATTERNS}
SELECT p.touches_count, CAST(count(*) AS BIGINT) AS deals,
  100.0 * count(*) FILTER (WHERE d.stage_semantic_id = 'S') / count(*) AS win_rate
FROM deals d JOIN p ON p.deal_id = d.id GROUP BY 1"""

TOUCH_DISTRIBUTION = f"""WITH {_BASE}, {_DA}, {_PATTERNS}
SELECT p.touches_count, CAST(count(*) AS BIGINT) AS deals,
  CAST(count(*) FILTER (WHERE d.stage_semantic_id = 'S') AS BIGINT) AS won_deals
FROM deals d JOIN p ON p.deal_id = d.id WHERE p.touches_count > 0 GROUP BY 1"""

WON_DEAL_AVERAGES = f"""WITH {_BASE}, {_DA}, {_PATTERNS}
SELECT avg(p.touches_count) AS avg_touches, avg(p.calls_count) AS avg_calls, avg(p.emails_count) AS avg_emails,
  avg(p.days_to_close) AS avg_days_to_close, avg(p.total_call_duration / 60.0) AS avg_call_minutes
FROM deals d JOIN p ON p.deal_id = d.id WHERE d.stage_semantic_id = 'S'"""

STALE_DEALS = f"""WITH {_BASE}, {_DA}, {_PATTERNS}
SELECT d.id, d.title, d.assigned_by_id, p.touches_count, p.last_activity_date,
  CAST(trunc(date_diff('second', p.last_activity_date, TIMESTAMP '2026-01-01 00:00:00') / 86400) AS BIGINT)
    AS days_no_contact
FROM deals d JOIN p ON p.deal_id = d.id
WHERE d.stage_semantic_id = 'P' AND p.touches_count < 5
  AND p.last_activity_date < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY"""

LONGEST_SILENCE = f"""WITH {_BASE}, {_DA},
g AS (SELECT deal_id, created - lag(created) OVER (PARTITION BY deal_id ORDER BY created, activity_id) AS gap
      FROM da WHERE created IS NOT NULL),
m AS (SELECT deal_id, CAST(trunc(max(epoch(gap)) / 86400) AS BIGINT) AS days, count(*) AS n FROM g GROUP BY deal_id)
SELECT d.id AS deal_id, CASE WHEN m.n >= 2 THEN m.days END AS longest_silence_days,
  coalesce(CASE WHEN m.n >= 2 THEN m.days END > 7, false) AS has_long_pause
FROM deals d LEFT JOIN m ON m.deal_id = d.id"""

FIRST_CONTACT = f"""WITH {_BASE}, {_DA}
SELECT d.id AS deal_id,
  CAST(date_diff('second', d.date_create, min(da.created) FILTER (WHERE da.created >= d.date_create)) AS BIGINT)
    AS first_contact_seconds,
  CAST(date_diff('second', d.date_create,
       min(da.created) FILTER (WHERE da.created >= d.date_create AND da.type_id = 2)) AS BIGINT) AS first_call_seconds
FROM deals d LEFT JOIN da ON da.deal_id = d.id GROUP BY d.id, d.date_create"""

RESPONSE_TIME = f"""WITH {_BASE}, {_DA},
inc AS (SELECT deal_id, created FROM da WHERE direction = 2 AND created IS NOT NULL),
rep AS (SELECT i.deal_id, i.created,
          (SELECT min(o.created) FROM da o WHERE o.deal_id = i.deal_id AND o.direction = 1
             AND o.created >= i.created) AS reply
        FROM inc i)
SELECT deal_id, CAST(count(*) AS BIGINT) AS answered,
  avg(epoch_us(reply) - epoch_us(created)) / 1000000.0 AS avg_response_seconds
FROM rep WHERE reply IS NOT NULL GROUP BY deal_id"""

CHANGED_SINCE = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, id, modified_at FROM (
  SELECT {_int('ID')} AS id, {_ts(mod)} AS modified_at,
    row_number() OVER (PARTITION BY {_int('ID')} ORDER BY {_instant(mod)} DESC, landed_at DESC, run_id DESC,
                       shard DESC, page_start DESC, page_pos DESC) AS rn
  FROM {table}
  WHERE {_int('ID')} IS NOT NULL
    AND {_instant(mod)} > epoch_us(TIMESTAMP '2025-12-13 21:00:00')
) WHERE rn = 1"""
    for entity, table, mod in [
        ("company", "company_records", "DATE_MODIFY"), ("contact", "contact_records", "DATE_MODIFY"),
        ("deal", "deal_records", "DATE_MODIFY"), ("activity", "activity_records", "LAST_UPDATED"),
    ]
)

RUN_LEDGER = """WITH ev AS (SELECT DISTINCT * FROM run_events),
s AS (SELECT run_id, entity_type, min("at") AS started_at, arg_min(sync_type, "at") AS sync_type
      FROM ev WHERE event = 'start' GROUP BY ALL),
e AS (SELECT run_id, entity_type, max("at") AS finished_at, arg_max(status, "at") AS status,
        arg_max(records_processed, "at") AS records_processed, arg_max(error_message, "at") AS error_message
      FROM ev WHERE event = 'end' GROUP BY ALL)
SELECT s.run_id, s.entity_type, s.sync_type, s.started_at, e.finished_at, coalesce(e.status, 'running') AS status,
  CAST(CASE WHEN e.run_id IS NULL THEN 0 ELSE coalesce(e.records_processed, 0) END AS BIGINT) AS records_processed,
  e.error_message, (epoch_us(e.finished_at) - epoch_us(s.started_at)) / 1000000.0 AS duration_seconds
FROM s LEFT JOIN e USING (run_id, entity_type)"""

YEAR_RANGE_COUNTS = f"""WITH deals AS ({NORMALIZE_DEALS}), activities AS ({NORMALIZE_ACTIVITIES}),
companies AS ({NORMALIZE_COMPANIES}), contacts AS ({NORMALIZE_CONTACTS}),
t AS (SELECT 'deal' AS entity, date_create AS ts FROM deals UNION ALL SELECT 'activity', created FROM activities
      UNION ALL SELECT 'contact', date_create FROM contacts UNION ALL SELECT 'company', date_create FROM companies),
spine AS (SELECT e AS entity, y AS year FROM (VALUES ('deal'), ('activity'), ('contact'), ('company')) v(e),
          (VALUES (2021), (2022), (2023), (2024), (2025)) w(y))
SELECT s.entity, CAST(s.year AS BIGINT) AS year,
  CAST((SELECT count(*) FROM t WHERE t.entity = s.entity AND t.ts >= make_timestamp(s.year, 1, 1, 0, 0, 0)
          AND t.ts < make_timestamp(s.year + 1, 1, 1, 0, 0, 0)) AS BIGINT) AS records
FROM spine s"""


# --- staff list, placeholders and rankings --------------------------------------------------

_PAGES = """pg AS (SELECT DISTINCT entity, run_id, shard, page_start, params, body, landed_at FROM crm_pages)"""

_USER_RECORDS = """ur AS (
  SELECT landed_at, run_id, page_start, unnest(json_extract(body, '$.result[*]')) AS rec,
         unnest(range(len(json_extract(body, '$.result[*]')))) AS pos
  FROM pg WHERE entity = 'user' AND json_type(body, '$.result') = 'ARRAY')"""

_USERS = f"""users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_int("rec->>'ID'")} AS id, nullif(rec->>'NAME', '') AS name, nullif(rec->>'LAST_NAME', '') AS last_name,
      nullif(rec->>'EMAIL', '') AS email, {_flag("rec->>'ACTIVE'")} AS active, {_flag("rec->>'IS_ADMIN'")} AS is_admin,
      nullif(rec->>'WORK_POSITION', '') AS work_position, nullif(rec->>'PERSONAL_MOBILE', '') AS personal_mobile,
      nullif(rec->>'TIME_ZONE', '') AS time_zone, {_ts("rec->>'DATE_REGISTER'")} AS date_register,
      {_ts("rec->>'LAST_ACTIVITY_DATE'")} AS last_activity_date, false AS is_stub,
      row_number() OVER (PARTITION BY {_int("rec->>'ID'")}
                         ORDER BY landed_at DESC, run_id DESC, page_start DESC, pos DESC) AS rn
    FROM ur WHERE {_int("rec->>'ID'")} IS NOT NULL) WHERE rn = 1)"""

_ALL = (f"{_BASE}, companies AS ({NORMALIZE_COMPANIES}), contacts AS ({NORMALIZE_CONTACTS}), {_PAGES}, "
        f"{_USER_RECORDS}, {_USERS}")

_MANAGER_STUBS = """mstubs AS (
  SELECT DISTINCT r AS id FROM (
    SELECT unnest([assigned_by_id, created_by_id]) AS r FROM companies
    UNION ALL SELECT unnest([assigned_by_id, created_by_id]) FROM contacts
    UNION ALL SELECT unnest([assigned_by_id, created_by_id, modify_by_id]) FROM deals
    UNION ALL SELECT unnest([responsible_id, author_id, editor_id]) FROM activities)
  WHERE r IS NOT NULL AND r <> 0 AND r NOT IN (SELECT id FROM users))"""

_MANAGERS = f"""{_MANAGER_STUBS},
managers AS (SELECT id, name, last_name FROM users
             UNION ALL SELECT id, 'User ' || CAST(id AS VARCHAR), NULL FROM mstubs)"""

_COMPANY_STUBS = """cstubs AS (
  SELECT DISTINCT r AS id FROM (SELECT company_id AS r FROM contacts UNION ALL SELECT company_id FROM deals)
  WHERE r IS NOT NULL AND r <> 0 AND r NOT IN (SELECT id FROM companies))"""

_CONTACT_STUBS = """kstubs AS (
  SELECT DISTINCT contact_id AS id FROM deals
  WHERE contact_id IS NOT NULL AND contact_id <> 0 AND contact_id NOT IN (SELECT id FROM contacts))"""

NORMALIZE_USERS = f"""WITH {_PAGES}, {_USER_RECORDS}, {_USERS} SELECT * FROM users"""

MANAGER_STUBS = f"""WITH {_ALL}, {_MANAGER_STUBS}
SELECT id, 'User ' || CAST(id AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS last_name, true AS active,
  false AS is_admin, true AS is_stub FROM mstubs"""

COMPANY_STUBS = f"""WITH {_ALL}, {_COMPANY_STUBS}
SELECT id, 'Company ' || CAST(id AS VARCHAR) AS title, true AS is_stub FROM cstubs"""

CONTACT_STUBS = f"""WITH {_ALL}, {_CONTACT_STUBS}
SELECT id, 'Contact ' || CAST(id AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS full_name, true AS is_stub FROM kstubs"""

_TOP = f"""{_DA}, {_PATTERNS}, {_MANAGERS},
top AS (
  SELECT m.id, m.name || ' ' || m.last_name AS manager_name,
    CAST(count(d.id) AS BIGINT) AS total_deals,
    CAST(count(d.id) FILTER (WHERE d.stage_semantic_id = 'S') AS BIGINT) AS won_deals,
    CAST(count(d.id) FILTER (WHERE d.stage_semantic_id = 'F') AS BIGINT) AS lost_deals,
    CAST(round(100.0 * count(d.id) FILTER (WHERE d.stage_semantic_id = 'S')
      / nullif(count(d.id) FILTER (WHERE d.stage_semantic_id IN ('S', 'F')), 0), 2) AS DOUBLE) AS win_rate,
    CAST(sum(d.opportunity) FILTER (WHERE d.stage_semantic_id = 'S') AS DECIMAL(28,2)) AS total_revenue,
    avg(p.touches_count) AS avg_touches, avg(p.days_to_close) AS avg_days_to_close
  FROM managers m LEFT JOIN deals d ON d.assigned_by_id = m.id LEFT JOIN p ON p.deal_id = d.id
  GROUP BY m.id, m.name, m.last_name)"""

TOP_MANAGERS = f"WITH {_ALL}, {_TOP} SELECT * FROM top"

MANAGER_LEADERBOARD = f"""WITH {_ALL}, {_TOP}
SELECT CAST(row_number() OVER (ORDER BY win_rate DESC NULLS FIRST, id) AS BIGINT) AS rank, id, manager_name,
  won_deals, lost_deals, win_rate, total_revenue
FROM top ORDER BY win_rate DESC NULLS FIRST, id LIMIT 10"""

TABLE_COUNTS = f"""WITH {_ALL}, {_MANAGERS}, {_CONTACT_STUBS}
SELECT 'deals' AS table_name, CAST(count(*) AS BIGINT) AS count FROM deals
UNION ALL SELECT 'activities', count(*) FROM activities
UNION ALL SELECT 'contacts', (SELECT count(*) FROM contacts) + (SELECT count(*) FROM kstubs)
UNION ALL SELECT 'managers', count(*) FROM managers"""

CLOSED_DEAL_FEATURES = f"""WITH {_ALL}, {_DA}, {_PATTERNS}, {_MANAGERS}
SELECT d.id, d.title, d.stage_semantic_id AS result, d.opportunity, p.touches_count, p.calls_count, p.emails_count,
  p.days_to_close, m.name || ' ' || m.last_name AS manager
FROM deals d LEFT JOIN p ON p.deal_id = d.id LEFT JOIN managers m ON m.id = d.assigned_by_id
WHERE d.stage_semantic_id IN ('S', 'F') ORDER BY d.id LIMIT 200"""

DEALS_ANALYTICS = f"""WITH {_ALL}, {_DA}, {_PATTERNS}, {_MANAGERS}, {_COMPANY_STUBS}, {_CONTACT_STUBS}
SELECT d.id, d.title, d.stage_semantic_id, d.opportunity, d.assigned_by_id, p.total_activities, p.calls_count,
  p.emails_count, p.touches_count, p.days_to_close, m.name || ' ' || m.last_name AS manager_name,
  k.full_name AS contact_name, c.title AS company_name
FROM deals d LEFT JOIN p ON p.deal_id = d.id LEFT JOIN managers m ON m.id = d.assigned_by_id
LEFT JOIN (SELECT id, full_name FROM contacts UNION ALL SELECT id, NULL FROM kstubs) k ON k.id = d.contact_id
LEFT JOIN (SELECT id, title FROM companies UNION ALL SELECT id, 'Company ' || CAST(id AS VARCHAR) FROM cstubs) c
  ON c.id = d.company_id"""

_LEADS = f"""lr AS (
  SELECT landed_at, run_id, page_start, unnest(json_extract(body, '$.result[*]')) AS rec,
         unnest(range(len(json_extract(body, '$.result[*]')))) AS pos
  FROM pg WHERE entity = 'lead' AND json_type(body, '$.result') = 'ARRAY'),
leads AS (SELECT DISTINCT {_int("rec->>'ID'")} AS id FROM lr WHERE {_int("rec->>'ID'")} IS NOT NULL)"""

FK_VIOLATIONS = f"""WITH {_ALL}, {_LEADS},
refs AS (
  SELECT 'contacts' AS child_table, 'company_id' AS child_column, 'companies' AS parent, company_id AS ref FROM contacts
  UNION ALL SELECT 'deals', 'company_id', 'companies', company_id FROM deals
  UNION ALL SELECT 'deals', 'contact_id', 'contacts', contact_id FROM deals
  UNION ALL SELECT 'deals', 'lead_id', 'leads', lead_id FROM deals
  UNION ALL SELECT 'companies', 'assigned_by_id', 'managers', assigned_by_id FROM companies
  UNION ALL SELECT 'companies', 'created_by_id', 'managers', created_by_id FROM companies
  UNION ALL SELECT 'contacts', 'assigned_by_id', 'managers', assigned_by_id FROM contacts
  UNION ALL SELECT 'contacts', 'created_by_id', 'managers', created_by_id FROM contacts
  UNION ALL SELECT 'deals', 'assigned_by_id', 'managers', assigned_by_id FROM deals
  UNION ALL SELECT 'deals', 'created_by_id', 'managers', created_by_id FROM deals
  UNION ALL SELECT 'deals', 'modify_by_id', 'managers', modify_by_id FROM deals
  UNION ALL SELECT 'activities', 'responsible_id', 'managers', responsible_id FROM activities
  UNION ALL SELECT 'activities', 'author_id', 'managers', author_id FROM activities
  UNION ALL SELECT 'activities', 'editor_id', 'managers', editor_id FROM activities
  UNION ALL SELECT 'activities', 'owner_id',
    CASE owner_type_id WHEN 1 THEN 'leads' WHEN 2 THEN 'deals' WHEN 3 THEN 'contacts' WHEN 4 THEN 'companies' END,
    owner_id FROM activities),
parents AS (SELECT 'companies' AS parent, id FROM companies UNION ALL SELECT 'contacts', id FROM contacts
  UNION ALL SELECT 'managers', id FROM users UNION ALL SELECT 'deals', id FROM deals
  UNION ALL SELECT 'leads', id FROM leads)
SELECT child_table, child_column, ref AS missing_id, CAST(count(*) AS BIGINT) AS ref_count
FROM refs r WHERE ref IS NOT NULL AND parent IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parents q WHERE q.parent = r.parent AND q.id = r.ref)
GROUP BY ALL"""

# --- transcripts and texts ---------------------------------------------------------------------

_TRANSCRIPTS = """tr AS (SELECT activity_id AS id, arg_max(transcript, transcribed_at) AS call_transcript
                        FROM call_transcripts GROUP BY activity_id)"""

TRANSCRIPT_PATCH = f"""WITH raw AS ({_latest("activity_records", "LAST_UPDATED",
    _int("ID") + " AS id, nullif(CALL_RECORD_URL, '') AS call_recording_url")}), {_TRANSCRIPTS}
SELECT raw.id, tr.call_transcript, raw.call_recording_url FROM raw LEFT JOIN tr ON tr.id = raw.id"""

ACTIVITY_TEXT = f"""WITH {_BASE}, {_TRANSCRIPTS}
SELECT a.id, a.owner_type_id, a.owner_id,
  CASE WHEN tr.call_transcript IS NOT NULL AND tr.call_transcript <> '' THEN tr.call_transcript ELSE a.description END
    AS text
FROM activities a LEFT JOIN tr ON tr.id = a.id WHERE a.description IS NOT NULL"""

ACTIVITY_SEARCH = f"""WITH {_BASE}
SELECT id, owner_type_id, owner_id FROM activities
WHERE list_contains(regexp_extract_all(lower(concat_ws(' ', subject, description)), '[\\p{{L}}\\p{{N}}]+'), 'коммерческое')
  AND list_contains(regexp_extract_all(lower(concat_ws(' ', subject, description)), '[\\p{{L}}\\p{{N}}]+'), 'предложение')"""

# --- reports on deals --------------------------------------------------------------------------

ENRICHMENT_CANDIDATES = f"""WITH {_BASE}
SELECT id, type_id, category_id FROM deals WHERE type_id IS NULL OR category_id IS NULL ORDER BY id LIMIT 1000"""

WIN_RATE_BY_SEGMENT = f"""WITH {_BASE}, companies AS ({NORMALIZE_COMPANIES}),
closed AS (SELECT d.*, c.company_type FROM deals d LEFT JOIN companies c ON c.id = d.company_id
           WHERE d.stage_semantic_id IN ('S', 'F')),
seg AS (
  SELECT 'all' AS segment_kind, CAST(NULL AS VARCHAR) AS segment_value, stage_semantic_id FROM closed
  UNION ALL SELECT 'manager', CAST(assigned_by_id AS VARCHAR), stage_semantic_id FROM closed
  UNION ALL SELECT 'utm_source', nullif(lower(trim(utm_source)), ''), stage_semantic_id FROM closed
  UNION ALL SELECT 'company_type', company_type, stage_semantic_id FROM closed)
SELECT segment_kind, segment_value, CAST(count(*) AS BIGINT) AS closed,
  CAST(count(*) FILTER (WHERE stage_semantic_id = 'S') AS BIGINT) AS won,
  CAST(round(100.0 * count(*) FILTER (WHERE stage_semantic_id = 'S') / count(*), 2) AS DOUBLE) AS win_rate
FROM seg GROUP BY ALL"""

PREDICTED_CLOSE = f"""WITH {_BASE}, {_DA}, {_PATTERNS},
med AS (SELECT d.category_id, CAST(floor(quantile_cont(p.days_to_close, 0.5)) AS BIGINT) AS median_days
        FROM deals d JOIN p ON p.deal_id = d.id
        WHERE d.stage_semantic_id = 'S' AND p.days_to_close IS NOT NULL GROUP BY d.category_id)
SELECT d.id AS deal_id, med.median_days,
  CAST(CAST(d.date_create AS DATE) + CAST(med.median_days AS INTEGER) AS DATE) AS predicted_close_date
FROM deals d LEFT JOIN med ON med.category_id = d.category_id WHERE d.stage_semantic_id = 'P'"""

DEAL_RISK = f"""WITH {_BASE}, {_DA}, {_PATTERNS},
g AS (SELECT deal_id, created - lag(created) OVER (PARTITION BY deal_id ORDER BY created, activity_id) AS gap
      FROM da WHERE created IS NOT NULL),
m AS (SELECT deal_id, CASE WHEN count(*) >= 2 THEN CAST(trunc(max(epoch(gap)) / 86400) AS BIGINT) END AS days
      FROM g GROUP BY deal_id),
f AS (SELECT d.id AS deal_id, coalesce(m.days > 7, false) AS long_pause, coalesce(p.touches_count < 5, false) AS few_touches,
        coalesce(p.emails_count > 0 AND p.calls_count = 0, false) AS email_only,
        coalesce(p.meetings_count = 0, false) AS no_meeting
      FROM deals d LEFT JOIN p ON p.deal_id = d.id LEFT JOIN m ON m.deal_id = d.id WHERE d.stage_semantic_id = 'P')
SELECT *, (CAST(long_pause AS INTEGER) + CAST(few_touches AS INTEGER) + CAST(email_only AS INTEGER)
           + CAST(no_meeting AS INTEGER)) / 4.0 AS risk_score FROM f"""

WEEKLY_TREND = f"""WITH {_BASE},
c AS (SELECT CAST(date_trunc('week', date_create) AS DATE) AS w, count(*) AS created FROM deals
      WHERE date_create IS NOT NULL GROUP BY 1),
o AS (SELECT CAST(date_trunc('week', closedate) AS DATE) AS w, count(*) FILTER (WHERE stage_semantic_id = 'S') AS won,
        count(*) FILTER (WHERE stage_semantic_id = 'F') AS lost,
        sum(opportunity) FILTER (WHERE stage_semantic_id = 'S') AS revenue
      FROM deals WHERE stage_semantic_id IN ('S', 'F') AND closedate IS NOT NULL GROUP BY 1),
b AS (SELECT min(w) AS lo, max(w) AS hi FROM (SELECT w FROM c UNION ALL SELECT w FROM o)),
weeks AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start FROM b),
t AS (SELECT weeks.week_start, CAST(coalesce(c.created, 0) AS BIGINT) AS created, CAST(coalesce(o.won, 0) AS BIGINT) AS won,
        CAST(coalesce(o.lost, 0) AS BIGINT) AS lost, CAST(coalesce(o.revenue, 0) AS DECIMAL(28,2)) AS revenue
      FROM weeks LEFT JOIN c ON c.w = weeks.week_start LEFT JOIN o ON o.w = weeks.week_start)
SELECT *, created - lag(created) OVER (ORDER BY week_start) AS created_change,
  won - lag(won) OVER (ORDER BY week_start) AS won_change,
  CAST(revenue - lag(revenue) OVER (ORDER BY week_start) AS DECIMAL(28,2)) AS revenue_change
FROM t"""

UPSERT_REPLAY = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT {_int('ID')} AS id, {_text('STAGE_ID')} AS stage_id, {_amount('OPPORTUNITY')} AS opportunity,
    {_ts('DATE_MODIFY')} AS date_modify, run_id,
    row_number() OVER (PARTITION BY {_int('ID')}
      ORDER BY coalesce({_instant('DATE_MODIFY')}, -9223372036854775807) DESC, landed_at DESC, run_id DESC,
               shard DESC, page_start DESC, page_pos DESC) AS rn
  FROM deal_records
  WHERE {_int('ID')} IS NOT NULL
    AND strptime(regexp_extract(run_id, '(\\d{{8}}T\\d{{4}})', 1), '%Y%m%dT%H%M')
        <= TIMESTAMP '2025-11-15 00:00:00'
) WHERE rn = 1"""

RECENT_RUNS = f"""WITH l AS ({RUN_LEDGER})
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id, entity_type) AS BIGINT) AS rank, run_id, entity_type,
  status, records_processed, duration_seconds
FROM l ORDER BY started_at DESC, run_id, entity_type LIMIT 20"""

FIELD_COMPLETENESS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count({col}) AS BIGINT) AS filled, count({col}) / count(*) AS share FROM ({sql})"""
    for table, sql, cols in [
        ("companies", NORMALIZE_COMPANIES, ["id", "title", "company_type", "email", "phone", "web", "address",
                                            "date_create", "date_modify", "assigned_by_id", "created_by_id",
                                            "is_stub"]),
        ("contacts", NORMALIZE_CONTACTS, ["id", "name", "second_name", "last_name", "full_name", "post",
                                          "company_id", "email", "phone", "birthdate", "source_id", "date_create",
                                          "date_modify", "assigned_by_id", "created_by_id", "is_stub"]),
        ("deals", NORMALIZE_DEALS, ["id", "title", "type_id", "stage_id", "stage_semantic_id", "category_id",
                                    "opportunity", "currency_id", "tax_value", "begindate", "closedate",
                                    "date_create", "date_modify", "closed", "company_id", "contact_id", "lead_id",
                                    "assigned_by_id", "created_by_id", "modify_by_id", "source_id", "utm_source",
                                    "utm_medium", "utm_campaign"]),
        ("activities", NORMALIZE_ACTIVITIES, ["id", "owner_type_id", "owner_id", "type_id", "provider_id",
                                              "direction", "subject", "description", "description_type", "created",
                                              "last_updated", "start_time", "end_time", "deadline", "completed",
                                              "is_completed", "call_duration", "responsible_id", "author_id",
                                              "editor_id"]),
    ]
    for col in cols
)

# --- lexicon matching ----------------------------------------------------------------------------

_TOKENS = "regexp_extract_all(lower({x}), '[\\p{{L}}\\p{{N}}]+')"
_MARKUP = "regexp_replace({x}, '<[^>]*>|\\[[^\\]]*\\]', ' ', 'g')"


def _tokens(x: str, markup: bool = True) -> str:
    inner = _MARKUP.format(x=x) if markup else x
    return _TOKENS.format(x=f"coalesce({inner}, '')")


_LEXICON = f"""lex AS (SELECT DISTINCT kind, label, array_to_string({_tokens('trim(term)')}, ' ') AS key,
                        len({_tokens('trim(term)')}) AS n FROM phrase_lexicon),
lexn AS (SELECT * FROM lex WHERE key <> '')"""

_DEAL_TEXTS = f"""{_TRANSCRIPTS},
txt AS (SELECT a.id, a.owner_type_id, a.owner_id, a.responsible_id, a.created,
          {_tokens("CASE WHEN tr.call_transcript IS NOT NULL AND tr.call_transcript <> '' THEN tr.call_transcript ELSE a.description END")}
            AS toks
        FROM activities a LEFT JOIN tr ON tr.id = a.id WHERE a.description IS NOT NULL)"""

_HITS = """hits AS (
  SELECT t.id, l.kind, l.label,
    len(list_filter(range(1, len(t.toks) - l.n + 2),
                    lambda i: array_to_string(t.toks[i:i + l.n - 1], ' ') = l.key)) AS k
  FROM txt t, lexn l)"""

_SCORES = """sc AS (
  SELECT t.id, t.owner_type_id, t.owner_id, t.responsible_id, t.created,
    coalesce(sum(h.k) FILTER (WHERE h.label = 'positive'), 0) AS p,
    coalesce(sum(h.k) FILTER (WHERE h.label = 'negative'), 0) AS q
  FROM txt t LEFT JOIN hits h ON h.id = t.id AND h.kind = 'sentiment' AND h.label IN ('positive', 'negative')
  GROUP BY ALL),
scored AS (SELECT *, CASE WHEN p + q > 0 THEN (p - q) / (p + q) ELSE 0.0 END AS score FROM sc)"""

DEAL_SENTIMENT = f"""WITH {_BASE}, {_DEAL_TEXTS}, {_LEXICON}, {_HITS}, {_SCORES}
SELECT owner_id AS deal_id, CAST(count(*) AS BIGINT) AS texts, avg(score) AS sentiment_score,
  count(*) FILTER (WHERE score > 0) / count(*) AS positive_ratio
FROM scored WHERE owner_type_id = 2 AND owner_id IN (SELECT id FROM deals) GROUP BY owner_id"""

MANAGER_MONTHLY_SENTIMENT = f"""WITH {_BASE}, {_DEAL_TEXTS}, {_LEXICON}, {_HITS}, {_SCORES}
SELECT responsible_id, CAST(date_trunc('month', created) AS DATE) AS month, CAST(count(*) AS BIGINT) AS texts,
  avg(score) AS sentiment_score
FROM scored GROUP BY ALL"""

_TAGS = f"""WITH {_BASE}, {_DEAL_TEXTS}, {_LEXICON}, {_HITS},
dt AS (SELECT * FROM txt WHERE owner_type_id = 2 AND owner_id IN (SELECT id FROM deals)),
found AS (SELECT DISTINCT dt.owner_id AS deal_id, h.kind, h.label FROM dt JOIN hits h ON h.id = dt.id
          WHERE h.k > 0 AND h.kind IN ('objection', 'pain_point', 'email_class')),
tags AS (SELECT d.deal_id,
  coalesce(list_sort(list(f.label) FILTER (WHERE f.kind = 'objection')), []) AS objections,
  coalesce(list_sort(list(f.label) FILTER (WHERE f.kind = 'pain_point')), []) AS pain_points,
  coalesce(list_sort(list(f.label) FILTER (WHERE f.kind = 'email_class')), []) AS email_classes
  FROM (SELECT DISTINCT owner_id AS deal_id FROM dt) d LEFT JOIN found f ON f.deal_id = d.deal_id
  GROUP BY d.deal_id)"""

PHRASE_TAGS = f"{_TAGS} SELECT * FROM tags"

PHRASE_TAG_FREQUENCY = f"""{_TAGS},
flat AS (SELECT deal_id, 'objection' AS kind, unnest(objections) AS label FROM tags
  UNION ALL SELECT deal_id, 'pain_point', unnest(pain_points) FROM tags
  UNION ALL SELECT deal_id, 'email_class', unnest(email_classes) FROM tags)
SELECT kind, label, CAST(count(*) AS BIGINT) AS deals, count(*) / (SELECT count(*) FROM tags) AS share
FROM flat GROUP BY ALL"""

DEAL_KEYWORDS = f"""WITH {_BASE}, {_DEAL_TEXTS},
dt AS (SELECT * FROM txt WHERE owner_type_id = 2 AND owner_id IN (SELECT id FROM deals)),
words AS (SELECT owner_id AS deal_id, unnest(toks) AS term FROM dt),
tf AS (SELECT deal_id, term, count(*) AS tf FROM words GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
nd AS (SELECT count(DISTINCT deal_id) AS n FROM tf),
s AS (SELECT tf.deal_id, tf.term, tf.tf * ln(nd.n / df.df) AS score FROM tf JOIN df USING (term), nd),
r AS (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY score DESC, term) AS rank FROM s WHERE score > 0)
SELECT deal_id, CAST(rank AS BIGINT) AS rank, term, score FROM r WHERE rank <= 5"""

TRANSCRIPTION_BACKLOG = f"""WITH raw AS ({_latest("activity_records", "LAST_UPDATED",
    _int("ID") + " AS id, " + _int("TYPE_ID") + " AS type_id, nullif(CALL_RECORD_URL, '') AS call_recording_url, "
    + _ts("CREATED") + " AS created")}), {_TRANSCRIPTS}
SELECT raw.id, raw.call_recording_url, raw.created FROM raw LEFT JOIN tr ON tr.id = raw.id
WHERE raw.type_id = 2 AND raw.call_recording_url IS NOT NULL AND tr.call_transcript IS NULL
ORDER BY raw.id LIMIT 10"""

RAW_FIELD_LOOKUP = f"""WITH d AS ({_latest("deal_records", "DATE_MODIFY", _int("ID") + " AS id, UF_CRM_FIELDS AS f")})
SELECT id,
  CASE WHEN json_valid(f) THEN json_extract_string(f, '$.UF_CRM_DELIVERY') END AS delivery,
  CASE WHEN json_valid(f) THEN TRY_CAST(json_extract_string(f, '$.UF_CRM_PRIORITY') AS BIGINT) END AS priority,
  CASE WHEN json_valid(f) THEN json_extract_string(f, '$.UF_CRM_CONTRACT_NO') END AS contract_no
FROM d"""

DEAL_BACKFILL = f"""WITH {_BASE}, {_PAGES},
det AS (SELECT * EXCLUDE (rn) FROM (
  SELECT {_int("json_extract_string(body, '$.result.ID')")} AS id,
    nullif(json_extract_string(body, '$.result.TYPE_ID'), '') AS type_id,
    {_int("json_extract_string(body, '$.result.CATEGORY_ID')")} AS category_id,
    row_number() OVER (PARTITION BY {_int("json_extract_string(body, '$.result.ID')")}
                       ORDER BY landed_at DESC, run_id DESC) AS rn
  FROM pg WHERE entity = 'deal_detail' AND json_type(body, '$.result') = 'OBJECT'
    AND {_int("json_extract_string(body, '$.result.ID')")} IS NOT NULL) WHERE rn = 1),
cand AS (SELECT id FROM deals WHERE type_id IS NULL OR category_id IS NULL ORDER BY id LIMIT 1000),
hit AS (SELECT det.* FROM det JOIN cand USING (id))
SELECT d.id, CASE WHEN h.id IS NOT NULL THEN h.type_id ELSE d.type_id END AS type_id,
  CASE WHEN h.id IS NOT NULL THEN h.category_id ELSE d.category_id END AS category_id,
  h.id IS NOT NULL AS backfilled
FROM deals d LEFT JOIN hit h ON h.id = d.id"""

SYNC_CURSOR = f"""WITH l AS ({RUN_LEDGER}),
cur AS (SELECT entity_type, max(started_at) FILTER (WHERE status = 'completed') AS last_completed_start FROM l GROUP BY 1),
mods AS (
  SELECT 'company' AS e, {_int('ID')} AS id, {_ts('DATE_MODIFY')} AS m FROM company_records
  UNION ALL SELECT 'contact', {_int('ID')}, {_ts('DATE_MODIFY')} FROM contact_records
  UNION ALL SELECT 'deal', {_int('ID')}, {_ts('DATE_MODIFY')} FROM deal_records
  UNION ALL SELECT 'activity', {_int('ID')}, {_ts('LAST_UPDATED')} FROM activity_records)
SELECT cur.entity_type, cur.last_completed_start,
  CAST((SELECT count(DISTINCT id) FROM mods WHERE mods.e = cur.entity_type AND mods.id IS NOT NULL
        AND (cur.last_completed_start IS NULL OR mods.m > cur.last_completed_start)) AS BIGINT) AS changed
FROM cur"""

SOURCE_PROFILE = f"""WITH {_PAGES},
pr AS (SELECT json_extract_string(params, '$.probe') AS probe,
         CAST(json_extract(params, '$.filter') AS VARCHAR) AS filter,
         json_extract(body, '$.error') IS NULL AND json_extract(body, '$.error_description') IS NULL AS available,
         coalesce(TRY_CAST(TRY_CAST(json_extract_string(body, '$.total') AS DOUBLE) AS BIGINT), 0) AS total,
         CAST(CASE WHEN json_type(body, '$.result') = 'ARRAY' THEN json_array_length(body, '$.result') ELSE 0 END
              AS BIGINT) AS returned,
         json_extract_string(body, '$.result[0].ID') AS first_id,
         coalesce(json_extract_string(body, '$.error_description'), json_extract_string(body, '$.error')) AS error,
         row_number() OVER (PARTITION BY json_extract_string(params, '$.probe'),
                            CAST(json_extract(params, '$.filter') AS VARCHAR) ORDER BY landed_at DESC) AS rn
       FROM pg WHERE entity = 'probe')
SELECT probe, filter, available, total, returned, first_id, error FROM pr WHERE rn = 1"""

_CATEGORY_RECORDS = f"""{_PAGES},
cp AS (SELECT run_id, landed_at, json_extract(body, '$.result') AS res FROM pg WHERE entity = 'deal_category'),
items AS (
  SELECT run_id, landed_at, unnest(json_extract(res, '$[*]')) AS it, unnest(range(CAST(json_array_length(res) AS BIGINT))) AS pos
  FROM cp WHERE json_type(res) = 'ARRAY'
  UNION ALL
  SELECT run_id, landed_at, unnest(json_extract(res, '$.categories[*]')), unnest(range(CAST(json_array_length(res, '$.categories') AS BIGINT)))
  FROM cp WHERE json_type(res) = 'OBJECT' AND json_type(res, '$.categories') = 'ARRAY'
  UNION ALL
  SELECT run_id, landed_at, json_extract(res, '$.categories'), 0
  FROM cp WHERE json_type(res) = 'OBJECT' AND json_type(res, '$.categories') = 'OBJECT'
  UNION ALL
  SELECT run_id, landed_at, unnest(json_extract(res, '$.*')), unnest(range(CAST(len(json_keys(res)) AS BIGINT)))
  FROM cp WHERE json_type(res) = 'OBJECT' AND json_extract(res, '$.categories') IS NULL),
cats AS (SELECT * EXCLUDE (rn) FROM (
  SELECT run_id, landed_at, TRY_CAST(trunc(TRY_CAST(json_extract_string(it, '$.id') AS DOUBLE)) AS BIGINT) AS id,
    json_extract_string(it, '$.name') AS name, json_extract_string(it, '$.sort') AS sort,
    json_extract_string(it, '$.isDefault') AS is_default,
    row_number() OVER (PARTITION BY run_id, TRY_CAST(trunc(TRY_CAST(json_extract_string(it, '$.id') AS DOUBLE)) AS BIGINT)
                       ORDER BY landed_at DESC, pos DESC) AS rn
  FROM items WHERE json_type(it) = 'OBJECT') WHERE rn = 1 AND id IS NOT NULL)"""

ENVELOPE_NORMALIZE = f"WITH {_CATEGORY_RECORDS} SELECT run_id, id, name, sort, is_default FROM cats"

_CATEGORIES = f"""{_CATEGORY_RECORDS},
latest_run AS (SELECT arg_max(run_id, landed_at) AS run_id FROM cats),
categories AS (SELECT id, CASE WHEN name IS NULL OR name = '' THEN 'Category ' || CAST(id AS VARCHAR) ELSE name END AS name,
    CAST(CASE WHEN {_int('sort')} IS NULL OR {_int('sort')} = 0 THEN 500 ELSE {_int('sort')} END AS BIGINT) AS sort,
    coalesce(is_default = 'Y', false) AS is_default
  FROM cats WHERE run_id = (SELECT run_id FROM latest_run))"""

NORMALIZE_CATEGORIES = f"WITH {_CATEGORIES} SELECT * FROM categories"

_STAGES = f"""{_CATEGORIES},
sp AS (SELECT json_extract_string(params, '$.filter.ENTITY_ID') AS entity_id, run_id, shard, page_start, landed_at, body,
         row_number() OVER (PARTITION BY json_extract_string(params, '$.filter.ENTITY_ID')
                            ORDER BY landed_at DESC, run_id DESC) AS rn
       FROM pg WHERE entity = 'deal_stage'),
srec AS (SELECT entity_id, unnest(json_extract(body, '$.result[*]')) AS rec, unnest(range(CAST(json_array_length(body, '$.result') AS BIGINT))) AS pos
         FROM sp WHERE rn = 1 AND json_type(body, '$.result') = 'ARRAY'),
stages AS (SELECT * EXCLUDE (rn) FROM (
  SELECT rec->>'STATUS_ID' AS id, c.id AS category_id, rec->>'STATUS_ID' AS status_id,
    CASE WHEN coalesce(rec->>'NAME', '') = '' THEN rec->>'STATUS_ID' ELSE rec->>'NAME' END AS name,
    CAST(CASE WHEN {_int("rec->>'SORT'")} IS NULL OR {_int("rec->>'SORT'")} = 0 THEN 500 ELSE {_int("rec->>'SORT'")} END
         AS BIGINT) AS sort,
    rec->>'COLOR' AS color, rec->>'SEMANTICS' AS semantics,
    row_number() OVER (PARTITION BY rec->>'STATUS_ID' ORDER BY c.id DESC, pos DESC) AS rn
  FROM srec JOIN categories c ON srec.entity_id = 'DEAL_STAGE_' || CAST(c.id AS VARCHAR)
  WHERE rec->>'STATUS_ID' IS NOT NULL) WHERE rn = 1)"""

NORMALIZE_STAGES = f"WITH {_STAGES} SELECT * FROM stages"

STAGE_FUNNEL = f"""WITH {_BASE}, {_STAGES},
agg AS (SELECT category_id, stage_id, count(*) AS deals, sum(opportunity) AS amount FROM deals GROUP BY ALL),
j AS (SELECT CASE WHEN agg.deals IS NULL THEN s.category_id ELSE agg.category_id END AS category_id, coalesce(agg.stage_id, s.id) AS stage_id,
        s.name AS stage_name, s.sort, CAST(coalesce(agg.deals, 0) AS BIGINT) AS deals,
        CAST(agg.amount AS DECIMAL(28,2)) AS amount
      FROM agg FULL OUTER JOIN stages s ON s.id = agg.stage_id)
SELECT *, CASE WHEN sum(deals) OVER (PARTITION BY category_id) > 0
               THEN deals / sum(deals) OVER (PARTITION BY category_id) END AS share FROM j"""

NORMALIZE_LEAD_STATUSES = f"""WITH {_PAGES},
sp AS (SELECT body, row_number() OVER (ORDER BY landed_at DESC, run_id DESC) AS rn FROM pg
       WHERE entity = 'lead_status' AND json_extract_string(params, '$.filter.ENTITY_ID') = 'STATUS'),
srec AS (SELECT unnest(json_extract(body, '$.result[*]')) AS rec, unnest(range(CAST(json_array_length(body, '$.result') AS BIGINT))) AS pos
         FROM sp WHERE rn = 1 AND json_type(body, '$.result') = 'ARRAY')
SELECT * EXCLUDE (rn) FROM (
  SELECT rec->>'STATUS_ID' AS id,
    CASE WHEN coalesce(rec->>'NAME', '') = '' THEN rec->>'STATUS_ID' ELSE rec->>'NAME' END AS name,
    CAST(CASE WHEN {_int("rec->>'SORT'")} IS NULL OR {_int("rec->>'SORT'")} = 0 THEN 500 ELSE {_int("rec->>'SORT'")} END
         AS BIGINT) AS sort,
    rec->>'COLOR' AS color, rec->>'SEMANTICS' AS semantics,
    row_number() OVER (PARTITION BY rec->>'STATUS_ID' ORDER BY pos DESC) AS rn
  FROM srec WHERE rec->>'STATUS_ID' IS NOT NULL) WHERE rn = 1"""

WON_LOST_CONTRAST = f"""WITH {_BASE}, {_DA}, {_PATTERNS},
c AS (SELECT p.*, CASE WHEN d.stage_semantic_id = 'S' THEN 1.0 ELSE 0.0 END AS won
      FROM deals d JOIN p ON p.deal_id = d.id WHERE d.stage_semantic_id IN ('S', 'F')),
l AS (UNPIVOT c ON total_activities, calls_count, emails_count, meetings_count, tasks_count, touches_count,
      total_call_duration, avg_call_duration, days_to_close INTO NAME feature VALUE value),
g AS (SELECT feature, avg(value) FILTER (WHERE won = 1.0) AS won_mean, avg(value) FILTER (WHERE won = 0.0) AS lost_mean,
        corr(value, won) AS correlation FROM l WHERE value IS NOT NULL GROUP BY feature),
h AS (SELECT feature, won_mean, lost_mean, CASE WHEN isnan(correlation) THEN NULL ELSE correlation END AS correlation FROM g)
SELECT *, CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS BIGINT) AS rank FROM h"""

# --- pages, landings and quality ---------------------------------------------------------------

NORMALIZE_LEADS = f"""WITH {_PAGES},
lr AS (SELECT landed_at, run_id, page_start, unnest(json_extract(body, '$.result[*]')) AS rec,
              unnest(range(len(json_extract(body, '$.result[*]')))) AS pos
       FROM pg WHERE entity = 'lead' AND json_type(body, '$.result') = 'ARRAY')
SELECT * EXCLUDE (rn) FROM (
  SELECT {_int("rec->>'ID'")} AS id, nullif(rec->>'TITLE', '') AS title, nullif(rec->>'NAME', '') AS name,
    nullif(rec->>'LAST_NAME', '') AS last_name, nullif(rec->>'COMPANY_TITLE', '') AS company_title,
    nullif(rec->>'STATUS_ID', '') AS status_id, nullif(rec->>'STATUS_SEMANTIC_ID', '') AS status_semantic_id,
    nullif(rec->>'SOURCE_ID', '') AS source_id, {_amount("rec->>'OPPORTUNITY'")} AS opportunity,
    coalesce(nullif(rec->>'CURRENCY_ID', ''), 'RUB') AS currency_id,
    json_extract_string(rec, '$.PHONE[0].VALUE') AS phone, json_extract_string(rec, '$.EMAIL[0].VALUE') AS email,
    {_ref("rec->>'ASSIGNED_BY_ID'")} AS assigned_by_id, {_ref("rec->>'CREATED_BY_ID'")} AS created_by_id,
    {_ts("rec->>'DATE_CREATE'")} AS date_create, {_ts("rec->>'DATE_MODIFY'")} AS date_modify,
    {_ts("rec->>'DATE_CLOSED'")} AS date_closed, nullif(rec->>'COMMENTS', '') AS comments,
    row_number() OVER (PARTITION BY {_int("rec->>'ID'")}
      ORDER BY coalesce({_instant("rec->>'DATE_MODIFY'")}, -9223372036854775807) DESC, landed_at DESC, run_id DESC,
               page_start DESC, pos DESC) AS rn
  FROM lr WHERE {_int("rec->>'ID'")} IS NOT NULL) WHERE rn = 1"""

_ENTITY_TABLES = [("company", "company_records", "DATE_MODIFY"), ("contact", "contact_records", "DATE_MODIFY"),
                  ("deal", "deal_records", "DATE_MODIFY"), ("activity", "activity_records", "LAST_UPDATED")]

PAGE_AUDIT = "\nUNION ALL\n".join(f"""SELECT * FROM (
  WITH pos AS (SELECT run_id, shard, page_start, page_pos, count(DISTINCT hash(t)) AS versions, max(total) AS total
               FROM {table} t GROUP BY ALL),
  pages AS (SELECT run_id, shard, page_start, count(*) AS n FROM pos GROUP BY ALL),
  per AS (SELECT run_id, shard, CAST(count(*) AS BIGINT) AS loaded, CAST(max(total) AS BIGINT) AS reported_total,
            CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS repeated_positions FROM pos GROUP BY ALL),
  pg2 AS (SELECT run_id, shard, CAST(count(*) AS BIGINT) AS pages, max(page_start) AS last FROM pages GROUP BY ALL),
  sh AS (SELECT p.run_id, p.shard, CAST(count(*) FILTER (WHERE p.n < 50 AND p.page_start <> g.last) AS BIGINT) AS short_pages
         FROM pages p JOIN pg2 g USING (run_id, shard) GROUP BY ALL),
  grid AS (SELECT run_id, shard, unnest(generate_series(0, last, 50)) AS off FROM pg2 WHERE last >= 0),
  miss AS (SELECT g.run_id, g.shard, CAST(count(*) FILTER (WHERE p.page_start IS NULL) AS BIGINT) AS missing_offsets
           FROM grid g LEFT JOIN pages p ON p.run_id = g.run_id AND p.shard = g.shard AND p.page_start = g.off
           GROUP BY ALL)
  SELECT '{entity}' AS entity, per.run_id, per.shard, per.loaded, per.reported_total, pg2.pages, sh.short_pages,
    coalesce(miss.missing_offsets, 0) AS missing_offsets, per.repeated_positions,
    coalesce(per.loaded = per.reported_total AND sh.short_pages = 0 AND coalesce(miss.missing_offsets, 0) = 0
             AND per.repeated_positions = 0, false) AS is_complete
  FROM per JOIN pg2 USING (run_id, shard) JOIN sh USING (run_id, shard)
  LEFT JOIN miss USING (run_id, shard))""" for entity, table, _mod in _ENTITY_TABLES)

LATE_VERSIONS = "\nUNION ALL\n".join(f"""SELECT * FROM (
  WITH b AS (SELECT run_id, shard, page_start, page_pos, landed_at,
               coalesce(CAST({_int('ID')} AS VARCHAR), ID) AS rid, {mod} AS mtext,
               coalesce({_instant(mod)}, -9223372036854775807) AS inst, hash(t) AS h FROM {table} t),
  c AS (SELECT *, row_number() OVER (PARTITION BY h, run_id, shard, page_start, page_pos
                                     ORDER BY landed_at, run_id, shard, page_start, page_pos) > 1 AS copy FROM b),
  r AS (SELECT *, CASE WHEN NOT copy THEN row_number() OVER (PARTITION BY rid, mtext, copy
                                                             ORDER BY landed_at, run_id, shard, page_start, page_pos) > 1
                       ELSE false END AS relisted,
          inst < max(inst) OVER (PARTITION BY rid ORDER BY landed_at, run_id, shard, page_start, page_pos
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late FROM c)
  SELECT '{entity}' AS entity, run_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE copy) AS BIGINT) AS copies,
    CAST(count(*) FILTER (WHERE relisted) AS BIGINT) AS relisted, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late
  FROM r GROUP BY run_id)""" for entity, table, mod in _ENTITY_TABLES)

_REJECT_COLUMNS = {
    "companies": ("company_records", "DATE_MODIFY", [("id", "ID", "int"), ("assigned_by_id", "ASSIGNED_BY_ID", "int"),
        ("created_by_id", "CREATED_BY_ID", "int"), ("date_create", "DATE_CREATE", "ts"), ("date_modify", "DATE_MODIFY", "ts")]),
    "contacts": ("contact_records", "DATE_MODIFY", [("id", "ID", "int"), ("company_id", "COMPANY_ID", "int"),
        ("assigned_by_id", "ASSIGNED_BY_ID", "int"), ("created_by_id", "CREATED_BY_ID", "int"),
        ("birthdate", "BIRTHDATE", "ts"), ("date_create", "DATE_CREATE", "ts"), ("date_modify", "DATE_MODIFY", "ts")]),
    "deals": ("deal_records", "DATE_MODIFY", [("id", "ID", "int"), ("category_id", "CATEGORY_ID", "int"),
        ("opportunity", "OPPORTUNITY", "amount"), ("tax_value", "TAX_VALUE", "amount"), ("begindate", "BEGINDATE", "ts"),
        ("closedate", "CLOSEDATE", "ts"), ("date_create", "DATE_CREATE", "ts"), ("date_modify", "DATE_MODIFY", "ts"),
        ("company_id", "COMPANY_ID", "int"), ("contact_id", "CONTACT_ID", "int"), ("lead_id", "LEAD_ID", "int"),
        ("assigned_by_id", "ASSIGNED_BY_ID", "int"), ("created_by_id", "CREATED_BY_ID", "int"),
        ("modify_by_id", "MODIFY_BY_ID", "int")]),
    "activities": ("activity_records", "LAST_UPDATED", [("id", "ID", "int"), ("owner_type_id", "OWNER_TYPE_ID", "int"),
        ("owner_id", "OWNER_ID", "int"), ("type_id", "TYPE_ID", "int"), ("direction", "DIRECTION", "int"),
        ("description_type", "DESCRIPTION_TYPE", "int"), ("created", "CREATED", "ts"),
        ("last_updated", "LAST_UPDATED", "ts"), ("start_time", "START_TIME", "ts"), ("end_time", "END_TIME", "ts"),
        ("deadline", "DEADLINE", "ts"), ("completed", "COMPLETED", "ts"), ("call_duration", "CALL_SRC", "int"),
        ("responsible_id", "RESPONSIBLE_ID", "int"), ("author_id", "AUTHOR_ID", "int"), ("editor_id", "EDITOR_ID", "int")]),
}
_PARSE = {"int": _int, "amount": _amount, "ts": _ts}


def _reject_query(table_name: str) -> str:
    table, mod, cols = _REJECT_COLUMNS[table_name]
    srcs = sorted({src for _, src, _ in cols} - {"CALL_SRC"})
    extra = ", CASE WHEN PROVIDER_ID = 'VOXIMPLANT' THEN RESULT_VALUE END AS CALL_SRC" if table_name == "activities" else ""
    latest = _latest(table, mod, ", ".join(srcs) + extra)
    parts = []
    for col, src, kind in cols:
        present = f"({src} IS NOT NULL AND lower(trim({src})) NOT IN ('', 'null'))"
        parts.append(f"""SELECT '{table_name}' AS table_name, '{col}' AS column_name,
  CAST(count(*) FILTER (WHERE {present}) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE {present} AND {_PARSE[kind](src)} IS NULL) AS BIGINT) AS rejects FROM v""")
    return f"SELECT * FROM (WITH v AS ({latest}) " + " UNION ALL ".join(parts) + ") WHERE present > 0"


FIELD_REJECT_COUNTS = "\nUNION ALL\n".join(_reject_query(t) for t in _REJECT_COLUMNS)

TABLE_CONFORM = f"""WITH
bad AS (SELECT DISTINCT 'deal' AS entity, run_id, shard, page_start, page_pos, ID AS raw_id FROM deal_records
        WHERE {_int('ID')} IS NULL
        UNION ALL SELECT DISTINCT 'activity', run_id, shard, page_start, page_pos, ID FROM activity_records
        WHERE {_int('ID')} IS NULL),
d AS ({_latest("deal_records", "DATE_MODIFY", "ID AS raw_id, " + _text("STAGE_ID") + " AS stage_id")}),
a AS ({_latest("activity_records", "LAST_UPDATED", "ID AS raw_id, " + _ref("OWNER_ID") + " AS owner_id, "
                + _int("OWNER_TYPE_ID") + " AS owner_type_id, " + _int("TYPE_ID") + " AS type_id")})
SELECT entity, raw_id, 'id' AS reason FROM bad
UNION ALL SELECT 'deal', raw_id, 'stage_id' FROM d WHERE stage_id IS NULL
UNION ALL SELECT 'activity', raw_id, CASE WHEN owner_id IS NULL THEN 'owner_id' WHEN owner_type_id IS NULL
  THEN 'owner_type_id' ELSE 'type_id' END FROM a WHERE owner_id IS NULL OR owner_type_id IS NULL OR type_id IS NULL"""

_AS_OF = "epoch_us(TIMESTAMP '2025-12-14 21:00:00')"
_CUTOFF = "epoch_us(TIMESTAMP '2025-12-13 21:00:00')"

_CUT_PLAIN = "epoch_us(TIMESTAMP '2025-12-14 21:00:00')"

REFRESH_PATTERNS = f"""WITH {_BASE}, {_DA}, {_PATTERNS},
changed_acts AS (SELECT DISTINCT {_int('ID')} AS id FROM activity_records WHERE {_instant('LAST_UPDATED')} > {_CUT_PLAIN}),
before AS ({_latest("(SELECT * FROM activity_records WHERE " + _instant("LAST_UPDATED") + " <= " + _CUT_PLAIN + ")",
                    "LAST_UPDATED", _int("OWNER_TYPE_ID") + " AS owner_type_id, " + _ref("OWNER_ID") + " AS owner_id, "
                    + _int("ID") + " AS id")}),
affected AS (
  SELECT {_int('ID')} AS deal_id FROM deal_records WHERE {_instant('DATE_MODIFY')} > {_CUT_PLAIN}
  UNION SELECT owner_id FROM activities WHERE owner_type_id = 2 AND id IN (SELECT id FROM changed_acts)
  UNION SELECT owner_id FROM before WHERE owner_type_id = 2 AND id IN (SELECT id FROM changed_acts))
SELECT deal_id, total_activities, calls_count, touches_count, last_activity_date, days_to_close
FROM p WHERE deal_id IN (SELECT deal_id FROM affected)"""

FULL_SYNC = f"""WITH {_ALL}, {_MANAGER_STUBS}, {_COMPANY_STUBS}, {_CONTACT_STUBS},
cats AS ({NORMALIZE_CATEGORIES}), stg AS ({NORMALIZE_STAGES}), lst AS ({NORMALIZE_LEAD_STATUSES}),
lds AS ({NORMALIZE_LEADS})
SELECT 'managers' AS table_name, CAST((SELECT count(*) FROM users) + (SELECT count(*) FROM mstubs) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM mstubs) AS BIGINT) AS stubs
UNION ALL SELECT 'deal_categories', (SELECT count(*) FROM cats), 0
UNION ALL SELECT 'deal_stages', (SELECT count(*) FROM stg), 0
UNION ALL SELECT 'lead_statuses', (SELECT count(*) FROM lst), 0
UNION ALL SELECT 'companies', (SELECT count(*) FROM companies) + (SELECT count(*) FROM cstubs), (SELECT count(*) FROM cstubs)
UNION ALL SELECT 'contacts', (SELECT count(*) FROM contacts) + (SELECT count(*) FROM kstubs), (SELECT count(*) FROM kstubs)
UNION ALL SELECT 'leads', (SELECT count(*) FROM lds), 0
UNION ALL SELECT 'deals', (SELECT count(*) FROM deals), 0
UNION ALL SELECT 'activities', (SELECT count(*) FROM activities), 0"""

ANALYTICS_REFRESH = f"""WITH {_ALL}, {_MANAGERS}
SELECT 'deal_patterns' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM deals
UNION ALL SELECT 'deals_analytics', count(*) FROM deals
UNION ALL SELECT 'top_managers', count(*) FROM managers"""

OUTCOME_SAMPLES = f"""WITH a AS ({DEALS_ANALYTICS})
SELECT * FROM (SELECT 'won' AS outcome, id, title, opportunity, total_activities, calls_count, emails_count, touches_count,
                 days_to_close, manager_name FROM a WHERE stage_semantic_id = 'S' ORDER BY id LIMIT 100)
UNION ALL
SELECT * FROM (SELECT 'lost', id, title, opportunity, total_activities, calls_count, emails_count, touches_count,
                 days_to_close, manager_name FROM a WHERE stage_semantic_id = 'F' ORDER BY id LIMIT 100)"""

# --- streamed tables equal their batch tables -------------------------------------------------------

STREAM_UPSERT_DEALS = f"SELECT id, stage_semantic_id, opportunity, date_modify FROM ({NORMALIZE_DEALS})"
STREAM_UPSERT_ACTIVITIES = (f"SELECT id, owner_type_id, owner_id, type_id, created, call_duration "
                            f"FROM ({NORMALIZE_ACTIVITIES})")
STREAM_DEAL_PATTERNS = (f"SELECT deal_id, total_activities, calls_count, emails_count, touches_count, total_call_duration, "
                        f"avg_call_duration, last_activity_date, days_to_close FROM ({DEAL_PATTERNS})")

PAGE_INGEST = f"""WITH {_CATEGORY_RECORDS.replace("cats AS", "unused_cats AS")},
lp AS (SELECT entity, run_id, shard, page_start, json_extract(body, '$.result') AS res FROM pg
       WHERE entity IN ('lead', 'user', 'deal_stage', 'lead_status', 'deal')),
recs AS (
  SELECT entity, run_id, shard, page_start, unnest(range(CAST(json_array_length(res) AS BIGINT))) AS pos,
         unnest(json_extract(res, '$[*]')) AS rec FROM lp WHERE json_type(res) = 'ARRAY'
  UNION ALL
  SELECT entity, run_id, shard, page_start, unnest(range(CAST(len(json_keys(res)) AS BIGINT))),
         unnest(json_extract(res, '$.*')) FROM lp WHERE json_type(res) = 'OBJECT'
  UNION ALL
  SELECT 'deal_category', i.run_id, p.shard, p.page_start, i.pos, i.it
  FROM items i JOIN (SELECT DISTINCT run_id, shard, page_start, landed_at FROM pg WHERE entity = 'deal_category') p
    ON p.run_id = i.run_id AND p.landed_at = i.landed_at
  WHERE json_type(i.it) = 'OBJECT')
SELECT entity, run_id, shard, CAST(page_start AS BIGINT) AS page_start, CAST(pos AS BIGINT) AS pos,
  CAST(rec AS VARCHAR) AS record FROM recs WHERE rec IS NOT NULL"""

# --- placeholder repair -------------------------------------------------------------------------

_BEFORE = "TIMESTAMP '2025-12-01 00:00:00'"


def _earlier(fragment: str) -> str:
    """A fragment rewritten to read only rows landed before the repair cutoff, under e-prefixed names."""
    for table in ["deal_records", "activity_records", "company_records", "contact_records", "crm_pages"]:
        fragment = fragment.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE landed_at < {_BEFORE})")
    for name in ["pg", "ur", "users", "deals", "activities", "companies", "contacts", "mstubs", "cstubs", "kstubs"]:
        fragment = re.sub(rf"\b{name}\b", f"e{name}", fragment)
    return fragment


_EARLIER = _earlier(f"""deals AS ({NORMALIZE_DEALS}), activities AS ({NORMALIZE_ACTIVITIES}),
companies AS ({NORMALIZE_COMPANIES}), contacts AS ({NORMALIZE_CONTACTS}), {_PAGES}, {_USER_RECORDS}, {_USERS},
{_MANAGER_STUBS}, {_COMPANY_STUBS}, {_CONTACT_STUBS}""")

STUB_REPAIR = f"""WITH {_ALL}, {_EARLIER},
refs AS (
  SELECT 'contacts' AS child, id AS row_id, 'company' AS dimension, company_id AS ref FROM contacts
  UNION ALL SELECT 'deals', id, 'company', company_id FROM deals
  UNION ALL SELECT 'deals', id, 'contact', contact_id FROM deals
  UNION ALL SELECT 'companies', id, 'manager', unnest([assigned_by_id, created_by_id]) FROM companies
  UNION ALL SELECT 'contacts', id, 'manager', unnest([assigned_by_id, created_by_id]) FROM contacts
  UNION ALL SELECT 'deals', id, 'manager', unnest([assigned_by_id, created_by_id, modify_by_id]) FROM deals
  UNION ALL SELECT 'activities', id, 'manager', unnest([responsible_id, author_id, editor_id]) FROM activities
  UNION ALL SELECT 'activities', id, CASE owner_type_id WHEN 3 THEN 'contact' WHEN 4 THEN 'company' END, owner_id
    FROM activities),
counts AS (SELECT dimension, ref AS id, count(*) AS ref_count
           FROM (SELECT DISTINCT * FROM refs WHERE ref IS NOT NULL AND dimension IS NOT NULL) GROUP BY ALL),
stubs AS (SELECT 'manager' AS dimension, id, id IN (SELECT id FROM users) AS repaired FROM emstubs
  UNION ALL SELECT 'company', id, id IN (SELECT id FROM companies) FROM ecstubs
  UNION ALL SELECT 'contact', id, id IN (SELECT id FROM contacts) FROM ekstubs)
SELECT s.dimension, s.id, CAST(coalesce(c.ref_count, 0) AS BIGINT) AS ref_count, s.repaired
FROM stubs s LEFT JOIN counts c USING (dimension, id)"""

# --- workload and lead sources ----------------------------------------------------------------------

MANAGER_ACTIVITY_LOAD = f"""WITH {_BASE}
SELECT responsible_id, CAST(date_trunc('week', created) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS activities,
  CAST(count(*) FILTER (WHERE type_id = 2) AS BIGINT) AS calls, CAST(count(*) FILTER (WHERE type_id = 4) AS BIGINT) AS emails,
  CAST(count(*) FILTER (WHERE type_id = 1) AS BIGINT) AS meetings, CAST(count(*) FILTER (WHERE type_id = 3) AS BIGINT) AS tasks,
  sum(call_duration) FILTER (WHERE type_id = 2) / 60.0 AS call_minutes,
  CAST(count(DISTINCT owner_id) FILTER (WHERE owner_type_id = 2) AS BIGINT) AS deals_touched
FROM activities WHERE created IS NOT NULL GROUP BY ALL"""

LEAD_CONVERSION = f"""WITH l AS ({NORMALIZE_LEADS})
SELECT source_id, CAST(count(*) AS BIGINT) AS leads,
  CAST(count(*) FILTER (WHERE status_semantic_id = 'S') AS BIGINT) AS converted,
  CAST(count(*) FILTER (WHERE status_semantic_id = 'F') AS BIGINT) AS lost,
  CAST(round(100.0 * count(*) FILTER (WHERE status_semantic_id = 'S') / count(*), 2) AS DOUBLE) AS conversion_rate
FROM l GROUP BY source_id"""

# Query name -> reference SQL, for the queries stated here.
REFERENCE_SQL = {
    "normalize_deals": NORMALIZE_DEALS,
    "normalize_activities": NORMALIZE_ACTIVITIES,
    "deal_activities": DEAL_ACTIVITIES,
    "deal_patterns": DEAL_PATTERNS,
    "deal_patterns_basic": DEAL_PATTERNS_BASIC,
    "pattern_extras": PATTERN_EXTRAS,
    "manager_win_share": MANAGER_WIN_SHARE,
    "deals_by_year": DEALS_BY_YEAR,
    "activity_type_counts": ACTIVITY_TYPE_COUNTS,
    "call_hour_duration": CALL_HOUR_DURATION,
    "call_hour_success": CALL_HOUR_SUCCESS,
    "won_by_touches": WON_BY_TOUCHES,
    "win_rate_by_touches": WIN_RATE_BY_TOUCHES,
    "touch_distribution": TOUCH_DISTRIBUTION,
    "won_deal_averages": WON_DEAL_AVERAGES,
    "stale_deals": STALE_DEALS,
    "longest_silence": LONGEST_SILENCE,
    "first_contact": FIRST_CONTACT,
    "response_time": RESPONSE_TIME,
    "changed_since": CHANGED_SINCE,
    "run_ledger": RUN_LEDGER,
    "year_range_counts": YEAR_RANGE_COUNTS,
    "normalize_companies": NORMALIZE_COMPANIES,
    "normalize_contacts": NORMALIZE_CONTACTS,
    "normalize_users": NORMALIZE_USERS,
    "top_managers": TOP_MANAGERS,
    "manager_leaderboard": MANAGER_LEADERBOARD,
    "table_counts": TABLE_COUNTS,
    "closed_deal_features": CLOSED_DEAL_FEATURES,
    "deals_analytics": DEALS_ANALYTICS,
    "transcript_patch": TRANSCRIPT_PATCH,
    "activity_text": ACTIVITY_TEXT,
    "activity_search": ACTIVITY_SEARCH,
    "enrichment_candidates": ENRICHMENT_CANDIDATES,
    "win_rate_by_segment": WIN_RATE_BY_SEGMENT,
    "predicted_close": PREDICTED_CLOSE,
    "deal_risk": DEAL_RISK,
    "weekly_trend": WEEKLY_TREND,
    "upsert_replay": UPSERT_REPLAY,
    "recent_runs": RECENT_RUNS,
    "field_completeness": FIELD_COMPLETENESS,
    "deal_sentiment": DEAL_SENTIMENT,
    "manager_monthly_sentiment": MANAGER_MONTHLY_SENTIMENT,
    "phrase_tags": PHRASE_TAGS,
    "phrase_tag_frequency": PHRASE_TAG_FREQUENCY,
    "deal_keywords": DEAL_KEYWORDS,
    "transcription_backlog": TRANSCRIPTION_BACKLOG,
    "raw_field_lookup": RAW_FIELD_LOOKUP,
    "deal_backfill": DEAL_BACKFILL,
    "sync_cursor": SYNC_CURSOR,
    "source_profile": SOURCE_PROFILE,
    "envelope_normalize": ENVELOPE_NORMALIZE,
    "normalize_categories": NORMALIZE_CATEGORIES,
    "normalize_stages": NORMALIZE_STAGES,
    "stage_funnel": STAGE_FUNNEL,
    "normalize_lead_statuses": NORMALIZE_LEAD_STATUSES,
    "won_lost_contrast": WON_LOST_CONTRAST,
    "normalize_leads": NORMALIZE_LEADS,
    "page_audit": PAGE_AUDIT,
    "late_versions": LATE_VERSIONS,
    "field_reject_counts": FIELD_REJECT_COUNTS,
    "table_conform": TABLE_CONFORM,
    "refresh_patterns": REFRESH_PATTERNS,
    "full_sync": FULL_SYNC,
    "analytics_refresh": ANALYTICS_REFRESH,
    "outcome_samples": OUTCOME_SAMPLES,
    "stream_upsert_deals": STREAM_UPSERT_DEALS,
    "stream_upsert_activities": STREAM_UPSERT_ACTIVITIES,
    "stream_deal_patterns": STREAM_DEAL_PATTERNS,
    "page_ingest": PAGE_INGEST,
    "manager_activity_load": MANAGER_ACTIVITY_LOAD,
    "lead_conversion": LEAD_CONVERSION,
}
