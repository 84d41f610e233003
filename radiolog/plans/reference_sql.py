"""Reference SQL (DuckDB dialect) of the jobs, rendered with their parameters.

Each function returns one SQL statement over views named after the tables
(``call_log``, ``id_history``, ``frames``, ``cursor_log``, ``registry_entries``).
Tests run these with DuckDB and compare the rows with the Spark jobs. Instants
are UTC text such as ``2024-12-31 00:00:00``.
"""

from __future__ import annotations

import datetime as dt

from radiolog.functions.talkgroup import talkgroup_sql
from radiolog.plans import attribution
from radiolog.plans import calls as c
from radiolog.plans import callsigns
from radiolog.plans import exports as e
from radiolog.plans import feed as f
from radiolog.plans import patterns as p
from radiolog.plans import registry as r
from radiolog.streaming import polls

_TG = talkgroup_sql("dest_group")
_INT_RADIO = r.INT32_TEXT_SQL.format(c="radio_id")
_INT_CURSOR = r.INT32_TEXT_SQL.format(c="update_number")


def _minus(as_of: str, delta: dt.timedelta) -> str:
    return (dt.datetime.fromisoformat(as_of) - delta).strftime("%Y-%m-%d %H:%M:%S.%f")


def _parts():
    return {
        "tg": _TG,
        "tg_c": talkgroup_sql("c.dest_group"),
        "current_users": c.CURRENT_USERS_CTE,
        "registry_rows": r.REGISTRY_ROWS_CTE.format(radio_id=_INT_RADIO),
        "registry_rejects": r.REGISTRY_REJECTS_CTE.format(radio_id=_INT_RADIO),
        "frame_split": f.FRAME_SPLIT_CTE,
        "cursor": _INT_CURSOR,
    }


def _sql(template: str, **params) -> str:
    return template.format(**_parts(), **params)


def talkgroup_names() -> str:
    return _sql(c.TALKGROUP_NAMES_SQL)


def talkgroup_activity(as_of: str, days: int = 2) -> str:
    return _sql(c.TALKGROUP_ACTIVITY_SQL, start=_minus(as_of, dt.timedelta(days=days)))


def recent_calls(as_of: str, days: int = 2) -> str:
    return _sql(c.RECENT_CALLS_SQL, start=_minus(as_of, dt.timedelta(days=days)))


def talkgroup_calls(talkgroup: str, as_of: str, days: int = 2) -> str:
    return _sql(c.TALKGROUP_CALLS_SQL, start=_minus(as_of, dt.timedelta(days=days)), talkgroup=talkgroup.replace("'", "''"))


def recent_calls_with_users(as_of: str, days: int = 2) -> str:
    return _sql(c.RECENT_CALLS_WITH_USERS_SQL, start=_minus(as_of, dt.timedelta(days=days)))


def calls_by_radio(radio_id: int, limit: int = 100) -> str:
    return _sql(c.CALLS_BY_RADIO_SQL, radio_id=int(radio_id), limit=int(limit))


def radio_activity() -> str:
    return _sql(c.RADIO_ACTIVITY_SQL)


def bridge_daily_volume() -> str:
    return _sql(c.BRIDGE_DAILY_VOLUME_SQL)


def site_signal_quality() -> str:
    return _sql(c.SITE_SIGNAL_QUALITY_SQL)


def top_talkers(as_of: str, days: int = 2) -> str:
    return _sql(c.TOP_TALKERS_SQL, start=_minus(as_of, dt.timedelta(days=days)))


def talkgroup_radios() -> str:
    return _sql(c.TALKGROUP_RADIOS_SQL)


def peer_activity(as_of: str, days: int = 2) -> str:
    return _sql(c.PEER_ACTIVITY_SQL, start=_minus(as_of, dt.timedelta(days=days)))


def talkgroup_activity_daily() -> str:
    return _sql(c.TALKGROUP_ACTIVITY_DAILY_SQL)


def future_dated_calls(as_of: str) -> str:
    return _sql(c.FUTURE_DATED_CALLS_SQL, as_of=as_of)


def unregistered_heard_radios() -> str:
    return _sql(c.UNREGISTERED_HEARD_RADIOS_SQL)


def materialize_call_table() -> str:
    return _sql(c.MATERIALIZE_CALL_TABLE_SQL)


def current_users() -> str:
    return _sql(r.CURRENT_USERS_SQL)


def users_as_of(as_of: str) -> str:
    return _sql(r.USERS_AS_OF_SQL, as_of=as_of)


def user_by_id(radio_id: int) -> str:
    return _sql(r.USER_BY_ID_SQL, radio_id=int(radio_id))


def changed_id_history(as_of: str, days: int = 1) -> str:
    return _sql(r.CHANGED_ID_HISTORY_SQL, start=_minus(as_of, dt.timedelta(days=days)))


def radios_with_changes() -> str:
    return _sql(r.RADIOS_WITH_CHANGES_SQL)


def callsign_radio_counts() -> str:
    return _sql(r.CALLSIGN_RADIO_COUNTS_SQL)


def last_heard_users() -> str:
    return _sql(r.LAST_HEARD_USERS_SQL)


def roster() -> str:
    return _sql(r.ROSTER_SQL)


def registry_rows() -> str:
    return _sql(r.REGISTRY_ROWS_SQL)


def registry_rejects() -> str:
    return _sql(r.REGISTRY_REJECTS_SQL)


def registry_load_diff(load_no: int) -> str:
    return _sql(r.REGISTRY_LOAD_DIFF_SQL, load_no=int(load_no))


def retired_ids() -> str:
    return _sql(r.RETIRED_IDS_SQL)


def _added(load_filter: str) -> str:
    return r.ADDED_VERSIONS_CTE.format(load_filter=load_filter)


def load_registry(load_no: int) -> str:
    return _sql(r.LOAD_REGISTRY_SQL, added_versions=_added(f"load_no = {int(load_no)}"))


def replay_registry_loads() -> str:
    return _sql(r.REPLAY_REGISTRY_LOADS_SQL, added_versions=_added("TRUE"))


def load_registry_counts() -> str:
    return _sql(r.LOAD_REGISTRY_COUNTS_SQL, added_versions=_added("TRUE"))


def _contacts_cte(initial: bool) -> str:
    heard = r.LAST_HEARD_USERS_SQL.strip()
    heard = heard[len("WITH ") :] if heard.startswith("WITH ") else heard
    heard_cte = _sql("heard_users AS (WITH " + heard + ")")
    title = {k: e.TITLE_CASE_SQL.format(c=k) for k in ("name", "city", "state", "country")}
    init = "|| coalesce(upper(surname[1]), '')" if initial else ""
    body = e.CONTACTS_SQL.format(
        heard=heard_cte,
        title_name=title["name"],
        title_city=title["city"],
        title_state=title["state"],
        title_country=title["country"],
        initial=init,
    )
    return body


def contacts() -> str:
    return _contacts_cte(False)


def contacts_with_initial() -> str:
    return _contacts_cte(True)


def _csv_fields() -> dict:
    return {f"f_{k}": e.CSV_FIELD_SQL.format(c=k) for k in ("callsign", "name", "city", "state", "country")}


def tyt_contacts_csv() -> str:
    return e.TYT_CONTACTS_CSV_SQL.format(contacts="contacts AS (" + contacts() + ")", **_csv_fields())


def anytone_contacts_csv() -> str:
    return e.ANYTONE_CONTACTS_CSV_SQL.format(contacts="contacts AS (" + contacts() + ")", **_csv_fields())


def roster_json_export() -> str:
    heard = r.LAST_HEARD_USERS_SQL.strip()[len("WITH ") :]
    heard_cte = _sql("heard_users AS (WITH " + heard + ")")
    return e.ROSTER_JSON_EXPORT_SQL.format(heard=heard_cte, json_time=e.JSON_TIME_SQL.format(c="last_heard"))


def talkgroup_activity_json(as_of: str, days: int = 2) -> str:
    inner = talkgroup_activity(as_of, days)
    return e.TALKGROUP_ACTIVITY_JSON_SQL.format(activity=inner, json_time=e.JSON_TIME_SQL.format(c="last_heard"))


def frame_records() -> str:
    return _sql(f.FRAME_RECORDS_SQL)


def frame_activity() -> str:
    return _sql(f.FRAME_ACTIVITY_SQL)


def ingest_log_rows() -> str:
    return _sql(f.INGEST_LOG_ROWS_SQL)


def dmr_ids() -> str:
    return _sql(f.DMR_IDS_SQL)


def signal_metrics() -> str:
    return _sql(f.SIGNAL_METRICS_SQL)


def resume_cursor() -> str:
    return _sql(f.RESUME_CURSOR_SQL)


def cursor_restarts() -> str:
    return _sql(f.CURSOR_RESTARTS_SQL)


def talkgroup_hourly_profile() -> str:
    return _sql(c.TALKGROUP_HOURLY_PROFILE_SQL)


def radio_roaming() -> str:
    return _sql(c.RADIO_ROAMING_SQL)


def talkgroup_conversations() -> str:
    return _sql(p.TALKGROUP_CONVERSATIONS_SQL)


def site_outages(as_of: str) -> str:
    return _sql(p.SITE_OUTAGES_SQL, as_of=as_of)


def radio_id_conflicts() -> str:
    return _sql(p.RADIO_ID_CONFLICTS_SQL)


def poll_resume_check() -> str:
    return _sql(f.POLL_RESUME_CHECK_SQL)


def repair_year_ahead_calls(as_of: str) -> str:
    return _sql(c.REPAIR_YEAR_AHEAD_CALLS_SQL, as_of=as_of)


def operator_activity_monthly() -> str:
    return _sql(attribution.OPERATOR_ACTIVITY_MONTHLY_SQL)


def callsign_typos() -> str:
    return _sql(callsigns.CALLSIGN_TYPOS_SQL)


def unanswered_polls(seconds: int = 30) -> str:
    return _sql(polls.UNANSWERED_POLLS_SQL, seconds=int(seconds))
