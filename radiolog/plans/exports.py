"""Contact lists for radios and JSON documents of the roster and talkgroup activity.

The contact rows are computed in parallel (one row per heard radio); only the
final write of each single-file export runs in one task, which is what a single
file requires. Line numbers come from a distributed numbering, not from a
window over all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog import sources
from radiolog.functions import csv_line, json_object, title_case
from radiolog.operators import views
from radiolog.operators.ordering import number_rows
from radiolog.plans import calls as call_jobs
from radiolog.plans.tables import call_log, id_history
from radiolog.sinks import checkpoint_dir, write_json_rows, write_single_text_file

# Header of the numbered contact file.
ANYTONE_HEADER = ("No.", "Radio ID", "Callsign", "Name", "City", "State", "Country", "Remarks", "Call Type", "Call Alert")
# Fixed values of the numbered contact file's last two columns.
ANYTONE_CALL_TYPE = "Private Call"
ANYTONE_CALL_ALERT = "None"
# Default file names of the export bundle (configurable per call).
BUNDLE_FILES = {
    "tyt": "contacts-tyt.csv",
    "anytone": "contacts-anytone.csv",
    "roster_json": "roster.json",
}


def contact_order() -> list:
    """Newest contact first, ties by radio ID."""
    return [F.desc("last_heard"), F.asc("radio_id")]

ROSTER_KEYS = ["radio_id", "callsign", "name", "city", "state", "country", "last_heard"]


def contacts_of(heard: DataFrame, surname_initial: bool = False) -> DataFrame:
    """Registered heard radios formatted for radios: callsign upper-cased, name and
    places title-cased, a null name as ''. With ``surname_initial`` the name is
    followed by the surname's upper-cased first character."""
    rows = heard.filter(F.col("callsign").isNotNull() & (F.col("callsign") != ""))
    name = F.coalesce(title_case("name"), F.lit(""))
    if surname_initial:
        name = F.concat(name, F.coalesce(F.upper(F.substring("surname", 1, 1)), F.lit("")))
    return rows.select(
        "radio_id",
        F.upper("callsign").alias("callsign"),
        name.alias("name"),
        title_case("city").alias("city"),
        title_case("state").alias("state"),
        title_case("country").alias("country"),
        "last_heard",
    )


def contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contact list of heard, registered users."""
    return contacts_of(views.last_heard_users(call_log(spark, root), id_history(spark, root)))


def contacts_with_initial(spark: SparkSession, root: str) -> DataFrame:
    """Contact list whose name carries the surname's initial."""
    return contacts_of(views.last_heard_users(call_log(spark, root), id_history(spark, root)), surname_initial=True)


def numbered_contacts(contact_rows: DataFrame) -> DataFrame:
    """Contacts with ``n``: their 1-based place, newest first (ties by radio ID)."""
    return number_rows(contact_rows, contact_order(), name="n")


def tyt_lines(contact_rows: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Headerless seven-column CSV lines, newest contact first."""
    numbered = numbered if numbered is not None else numbered_contacts(contact_rows)
    line = csv_line(
        F.col("radio_id"), F.col("callsign"), F.col("name"), F.col("city"), F.col("state"), F.lit(None).cast("string"), F.col("country")
    )
    return numbered.select(F.col("n").alias("line_no"), line.alias("line"))


def anytone_lines(contact_rows: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Numbered CSV lines with a header line first."""
    numbered = numbered if numbered is not None else numbered_contacts(contact_rows)
    line = csv_line(
        F.col("n"),
        F.col("radio_id"),
        F.col("callsign"),
        F.col("name"),
        F.col("city"),
        F.col("state"),
        F.col("country"),
        F.lit(None).cast("string"),
        F.lit(ANYTONE_CALL_TYPE),
        F.lit(ANYTONE_CALL_ALERT),
    )
    body = numbered.select((F.col("n") + 1).cast("int").alias("line_no"), line.alias("line"))
    header = contact_rows.sparkSession.range(1).select(F.lit(1).alias("line_no"), F.lit(",".join(ANYTONE_HEADER)).alias("line"))
    return header.unionByName(body)


def roster_json_of(heard: DataFrame) -> DataFrame:
    """The whole roster as one JSON array document, in roster order.

    Objects are rendered in parallel; only the final concatenation gathers them,
    as a single document requires."""
    objs = heard.select(
        "radio_id", "last_heard", json_object(*[F.col(k) for k in ROSTER_KEYS]).alias("obj")
    )
    numbered = number_rows(objs, contact_order(), name="i")
    doc = numbered.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "obj"))), lambda s: s["obj"]), ",").alias("body")
    )
    return doc.select(F.concat(F.lit("["), F.coalesce("body", F.lit("")), F.lit("]")).alias("json"))


def _out_dir(spark: SparkSession, out_dir: str | None, stamp: bool = True) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    base = sources.work_root(spark)
    if stamp:
        return f"{base}/{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}"
    return base


def export_tyt(contact_rows: DataFrame, path: str, numbered: DataFrame | None = None) -> DataFrame:
    """Write the headerless contact file (LF line ends) as one file; return its lines."""
    checkpoint_dir(contact_rows.sparkSession)
    lines = tyt_lines(contact_rows, numbered).checkpoint(eager=True)
    write_single_text_file(lines.select("line", "line_no"), path, "\n", order_by="line_no")
    return lines


def export_anytone(contact_rows: DataFrame, path: str, numbered: DataFrame | None = None) -> DataFrame:
    """Write the numbered contact file (CRLF record ends) as one file; return its lines."""
    checkpoint_dir(contact_rows.sparkSession)
    lines = anytone_lines(contact_rows, numbered).checkpoint(eager=True)
    write_single_text_file(lines.select("line", "line_no"), path, "\r\n", order_by="line_no")
    return lines


def export_roster_json(heard: DataFrame, path: str) -> DataFrame:
    """Write the roster of ``heard`` users as one JSON document file; return it as one row."""
    checkpoint_dir(heard.sparkSession)
    doc = roster_json_of(heard).checkpoint(eager=True)
    write_single_text_file(doc, path, "\n")
    return doc


def tyt_contacts_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the headerless contact file (LF line ends); return its lines."""
    path = path or f"{_out_dir(spark, None, False)}/{BUNDLE_FILES['tyt']}"
    return export_tyt(contacts(spark, root), path)


def anytone_contacts_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the numbered contact file (CRLF record ends); return its lines."""
    path = path or f"{_out_dir(spark, None, False)}/{BUNDLE_FILES['anytone']}"
    return export_anytone(contacts(spark, root), path)


def roster_json_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the roster JSON document as one file; return it as one row."""
    path = path or f"{_out_dir(spark, None, False)}/{BUNDLE_FILES['roster_json']}"
    return export_roster_json(views.last_heard_users(call_log(spark, root), id_history(spark, root)), path)


def talkgroup_activity_json(spark: SparkSession, root: str, as_of=None, since=None, path: str | None = None) -> DataFrame:
    """Talkgroup activity as JSON objects, one per row, written as JSON lines."""
    act = call_jobs.talkgroup_activity(spark, root, as_of, since)
    out = act.select("talkgroup", json_object(F.col("last_heard"), F.col("n_calls"), F.col("talkgroup")).alias("json"))
    path = path or f"{_out_dir(spark, None, False)}/talkgroup_activity"
    write_json_rows(act, path)
    return out


def export_bundle(heard: DataFrame, out_dir: str, file_names: dict | None = None) -> DataFrame:
    """Write both contact files and the roster JSON of ``heard`` users into
    ``out_dir`` from one pinned snapshot; one row per file with its record count.
    ``file_names`` overrides the default names per kind (``tyt``, ``anytone``,
    ``roster_json``)."""
    names = {**BUNDLE_FILES, **(file_names or {})}
    spark = heard.sparkSession
    checkpoint_dir(spark)
    pinned = heard.checkpoint(eager=True)
    contact_rows = contacts_of(pinned)
    numbered = numbered_contacts(contact_rows)
    folder = out_dir.rstrip("/")
    tyt = export_tyt(contact_rows, f"{folder}/{names['tyt']}", numbered)
    anytone = export_anytone(contact_rows, f"{folder}/{names['anytone']}", numbered)
    export_roster_json(pinned, f"{folder}/{names['roster_json']}")
    return spark.createDataFrame(
        [("tyt", tyt.count()), ("anytone", anytone.count()), ("roster_json", 1)], "kind string, n_lines bigint"
    )


def export_contact_bundle(
    spark: SparkSession, root: str, out_dir: str | None = None, file_names: dict | None = None
) -> DataFrame:
    """Write both contact files and the roster JSON from one snapshot.

    The heard-user view is computed once and pinned with a reliable checkpoint,
    so the three files describe the same data even if the tables change while
    they are written. By default the folder is named by the run's UTC start time.
    Returns one row per file with its record count.
    """
    folder = _out_dir(spark, out_dir)
    return export_bundle(views.last_heard_users(call_log(spark, root), id_history(spark, root)), folder, file_names)


# Reference SQL (DuckDB) of the export jobs, over views named after the tables.
# ``{heard}`` is the last-heard-users CTE, ``{title}`` renders title case of ``{{c}}``.

TITLE_CASE_SQL = (
    "CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
    "regexp_extract_all({c}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), "
    "lambda r: CASE WHEN regexp_matches(r, '^[\\p{{L}}\\p{{N}}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END"
)

CSV_FIELD_SQL = (
    "CASE WHEN {c} IS NULL THEN '' WHEN {c} = '' OR regexp_matches({c}, '[,\"\\r\\n]') "
    "THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END"
)

CONTACTS_SQL = """
WITH {heard}
SELECT radio_id, upper(callsign) AS callsign, coalesce({title_name}, '') {initial} AS name,
       {title_city} AS city, {title_state} AS state, {title_country} AS country, last_heard
FROM heard_users WHERE callsign IS NOT NULL AND callsign <> ''
"""

TYT_CONTACTS_CSV_SQL = """
WITH {contacts}
SELECT CAST(row_number() OVER (ORDER BY last_heard DESC, radio_id) AS INTEGER) AS line_no,
       concat_ws(',', CAST(radio_id AS VARCHAR), {f_callsign}, {f_name}, {f_city}, {f_state}, '', {f_country}) AS line
FROM contacts
"""

ANYTONE_CONTACTS_CSV_SQL = """
WITH {contacts}
SELECT 1 AS line_no, 'No.,Radio ID,Callsign,Name,City,State,Country,Remarks,Call Type,Call Alert' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY last_heard DESC, radio_id) AS INTEGER),
       concat_ws(',', CAST(row_number() OVER (ORDER BY last_heard DESC, radio_id) AS VARCHAR), CAST(radio_id AS VARCHAR),
                 {f_callsign}, {f_name}, {f_city}, {f_state}, {f_country}, '', 'Private Call', 'None')
FROM contacts
"""

JSON_TIME_SQL = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')"

ROSTER_JSON_EXPORT_SQL = """
WITH {heard}
SELECT '[' || coalesce(string_agg(CAST(json_object('radio_id', radio_id, 'callsign', callsign, 'name', name,
         'city', city, 'state', state, 'country', country, 'last_heard', {json_time}) AS VARCHAR), ','
         ORDER BY last_heard DESC, radio_id), '') || ']' AS json
FROM heard_users
"""

TALKGROUP_ACTIVITY_JSON_SQL = """
SELECT talkgroup, CAST(json_object('last_heard', {json_time}, 'n_calls', n_calls, 'talkgroup', talkgroup) AS VARCHAR) AS json
FROM ({activity})
"""
