"""Jobs over the registry: current registrations, version history, snapshot
validation and loading, and grouping radios into operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog import schemas, sources
from radiolog.operators import registry as reg
from radiolog.operators import views
from radiolog.plans import params
from radiolog.plans.tables import call_log, id_history, registry_entries
from radiolog.sinks import checkpoint_dir, exists, publish_folder, publish_version


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every radio ID in the history."""
    return views.current_users(id_history(spark, root))


def users_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Registrations as they stood at ``as_of``: versions stored up to then only."""
    hist = id_history(spark, root).filter(F.col("updated_ts") <= params.instant(as_of))
    return views.current_users(hist)


def users_by_callsign(spark: SparkSession, root: str, callsign: str | None) -> DataFrame:
    """Radios whose current callsign equals the upper-cased argument exactly
    (none for a null argument)."""
    users = views.current_users(id_history(spark, root))
    return users.filter(F.col("callsign") == F.upper(F.lit(callsign))).select(*views.USER_COLUMNS)


def user_by_id(spark: SparkSession, root: str, radio_id: int) -> DataFrame:
    """Current registration of one radio: one row or none. The ID filter reaches the scan."""
    users = views.current_users(id_history(spark, root))
    return users.filter(F.col("radio_id") == radio_id).select(*views.USER_COLUMNS)


def changed_id_history(spark: SparkSession, root: str, as_of=None, since=None) -> DataFrame:
    """Every version of the radio IDs with more than one version and at least one
    stored at or after ``as_of - since`` (default 1 day). IDs that are merely new
    drop out.

    The version count and latest version time come from one grouped aggregate
    (combined before the shuffle, so a radio with very many versions costs no
    more than others); the few qualifying IDs then select their rows by semi-join.
    """
    start = params.window_start_micros(spark, as_of, since, "1 day")
    hist = id_history(spark, root)
    changed = (
        hist.groupBy("radio_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("updated_ts").alias("_last"))
        .filter((F.col("_n") > 1) & (F.col("_last") >= F.timestamp_micros(F.lit(start))))
        .select("radio_id")
    )
    return hist.join(changed, on="radio_id", how="left_semi").select(*schemas.HISTORY_COLUMNS).orderBy("radio_id", "id")


def radios_with_changes(spark: SparkSession, root: str) -> DataFrame:
    """Radio IDs with more than one version: count, first and last version time,
    distinct callsign texts."""
    agg = id_history(spark, root).groupBy("radio_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("updated_ts").alias("first_ts"),
        F.max("updated_ts").alias("last_ts"),
        F.count_distinct("callsign").alias("n_callsigns"),
    )
    return agg.filter(F.col("n_versions") > 1)


def callsign_radio_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per current non-empty callsign (case-sensitive): radio count and sorted IDs."""
    users = views.current_users(id_history(spark, root)).filter(F.col("callsign") != "")
    return users.groupBy("callsign").agg(
        F.count(F.lit(1)).alias("n_radios"), F.array_sort(F.collect_list("radio_id")).alias("radio_ids")
    )


def last_heard_users(spark: SparkSession, root: str) -> DataFrame:
    """Every known radio heard, its last call time and current registration."""
    return views.last_heard_users(call_log(spark, root), id_history(spark, root))


def roster(spark: SparkSession, root: str) -> DataFrame:
    """Heard radios with user columns, newest first, unregistered ones included."""
    heard = last_heard_users(spark, root)
    return heard.select(*views.USER_COLUMNS, "last_heard").orderBy(F.desc("last_heard"), "radio_id")


def registry_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered registry entries, typed and cleaned."""
    return reg.registry_rows(registry_entries(spark, root))


def registry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Entries that make their whole load invalid, with the reason."""
    return reg.registry_rejects(registry_entries(spark, root))


def registry_load_diff(spark: SparkSession, root: str, load_no: int) -> DataFrame:
    """Radio IDs of one snapshot against current registrations: ``new``,
    ``changed``, ``same`` or ``absent``. A radio listed twice counts by its last entry."""
    rows = reg.registry_rows(registry_entries(spark, root).filter(F.col("load_no") == load_no))
    rows = rows.filter(F.col("radio_id").isNotNull())
    snap = rows.groupBy("radio_id").agg(F.max(F.struct("pos", *schemas.USER_ATTRIBUTES)).alias("s"))
    snap = snap.select("radio_id", F.lit(True).alias("_in_load"), *[F.col(f"s.{c}").alias(f"a_{c}") for c in schemas.USER_ATTRIBUTES])
    users = views.current_users(id_history(spark, root)).select(
        "radio_id", F.lit(True).alias("_in_users"), *[F.col(c).alias(f"b_{c}") for c in schemas.USER_ATTRIBUTES]
    )
    both = snap.join(users, on="radio_id", how="full_outer")
    same = F.lit(True)
    for c in schemas.USER_ATTRIBUTES:
        same = same & (F.coalesce(F.col(f"a_{c}"), F.lit("")) == F.coalesce(F.col(f"b_{c}"), F.lit("")))
    status = (
        F.when(F.col("_in_users").isNull(), F.lit("new"))
        .when(F.col("_in_load").isNull(), F.lit("absent"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select(
        "radio_id", status.alias("status"), F.col("b_callsign").alias("callsign_before"), F.col("a_callsign").alias("callsign_after")
    )


def retired_ids(spark: SparkSession, root: str) -> DataFrame:
    """Current registrations that the newest valid snapshot no longer lists; none without a
    valid snapshot."""
    entries = registry_entries(spark, root)
    users = views.current_users(id_history(spark, root)).select("radio_id", "callsign", "updated_ts")
    newest = reg.load_validity(entries).filter("valid").agg(F.max("load_no")).first()[0]
    if newest is None:
        return users.limit(0)
    listed = reg.registry_rows(entries.filter(F.col("load_no") == newest)).select("radio_id").filter("radio_id is not null")
    return users.join(listed, on="radio_id", how="left_anti")


def _valid_rows(entries: DataFrame) -> DataFrame:
    valid = reg.load_validity(entries).filter("valid").select("load_no")
    return reg.registry_rows(entries.join(valid, on="load_no", how="left_semi"))


def load_registry_rows(spark: SparkSession, root: str, load_no: int) -> DataFrame:
    """History rows one snapshot would add (none when the snapshot is invalid)."""
    entries = registry_entries(spark, root).filter(F.col("load_no") == load_no)
    return reg.added_versions(_valid_rows(entries), id_history(spark, root))


def replay_registry_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows added by applying every delivered snapshot in load order."""
    return reg.added_versions(_valid_rows(registry_entries(spark, root)), id_history(spark, root))


def load_registry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered load: entries, validity and history rows added by the replay."""
    entries = registry_entries(spark, root)
    return _load_counts(entries, reg.added_versions(_valid_rows(entries), id_history(spark, root)))


def _load_counts(entries: DataFrame, added: DataFrame) -> DataFrame:
    n_added = added.groupBy("load_no").agg(F.count(F.lit(1)).alias("n_added"))
    counts = reg.load_validity(entries).join(n_added, on="load_no", how="left")
    return counts.select("load_no", "n_entries", "valid", F.coalesce("n_added", F.lit(0)).cast("long").alias("n_added"))


def append_registry_loads(
    spark: SparkSession, entries: DataFrame, history_paths: list[str], target: str
) -> DataFrame:
    """Apply snapshots to the history table at ``target`` (partitioned by ``load_no``).

    The stored history is every table in ``history_paths`` plus ``target``. Each
    valid load not yet in ``target`` is validated, then written to a staging
    folder and published as its ``load_no=<n>`` partition in one rename, so a load
    is stored whole or not at all, and a rerun skips loads already published.
    What became of each load is kept beside the table (:func:`read_load_outcomes`).
    Returns the rows added by this call.
    """
    stored = sources.read_id_history(spark, target)
    done = stored.select("load_no").distinct()
    for path in history_paths:
        stored = stored.unionByName(sources.read_id_history(spark, path))
    pending = entries.join(done, "load_no", "left_anti").select(*entries.columns)
    checkpoint_dir(spark)
    added = reg.added_versions(_valid_rows(pending), stored).checkpoint(eager=True)
    loads = sorted(r["load_no"] for r in added.select("load_no").distinct().collect())
    staging = f"{target.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    if loads:
        added.hint("rebalance", "load_no").write.partitionBy("load_no").parquet(staging)
    for n in loads:
        if not publish_folder(spark, f"{staging}/load_no={n}", f"{target.rstrip('/')}/load_no={n}"):
            raise FileExistsError(f"load {n} was published to {target} by another writer")
    store_load_outcomes(_load_counts(pending, added), target)
    return added


def store_load_outcomes(outcomes: DataFrame, target: str) -> None:
    """Keep what a run did with each of its loads beside the history table ``target``."""
    publish_version(outcomes.sparkSession, f"{target.rstrip('/')}_outcomes", outcomes.write.parquet)


def read_load_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """What each run did with the snapshots it was given: entries processed, whether they were
    accepted, and rows added to the history table ``target``. ``version`` names the run and
    begins with its time."""
    return spark.read.parquet(f"{target.rstrip('/')}_outcomes")


def load_registry(spark: SparkSession, root: str, load_no: int, target: str | None = None) -> DataFrame:
    """Load one snapshot into the history, all or nothing, and return the rows added.

    ``target`` is the history table written to (by default a fresh folder in the
    shared work area); the data root's ``id_history`` counts as stored history.
    """
    target = target or f"{sources.work_root(spark)}/history"
    entries = registry_entries(spark, root).filter(F.col("load_no") == load_no)
    return append_registry_loads(spark, entries, [sources.table_path(root, "id_history")], target)


def replay_registry_loads(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply every delivered snapshot in load order and return the rows added."""
    target = target or f"{sources.work_root(spark)}/history"
    return append_registry_loads(spark, registry_entries(spark, root), [sources.table_path(root, "id_history")], target)


def operator_radio_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group radio IDs linked by a shared non-empty callsign (upper-cased) in any
    version, directly or through other radios: connected components by
    min-label propagation over the radio-callsign graph.

    Each round is two grouped minimums, three joins and a pointer jump; labels
    are checkpointed every round so the plan stays short, and rounds stop when no
    label changes. Labels only ever decrease, so this always ends; the number of
    rounds follows the length of the longest chain of links (shortened by the
    jumps), not the data size, and is not capped.
    """
    hist = id_history(spark, root)
    edges = (
        hist.select("radio_id", F.upper("callsign").alias("cs"))
        .filter(F.col("cs") != "")
        .distinct()
    )
    checkpoint_dir(spark)
    edges = edges.checkpoint(eager=True)
    labels = hist.select("radio_id").distinct().withColumn("label", F.col("radio_id")).checkpoint(eager=True)
    while True:
        per_cs = edges.join(labels, on="radio_id").groupBy("cs").agg(F.min("label").alias("m"))
        per_radio = edges.join(per_cs, on="cs").groupBy("radio_id").agg(F.min("m").alias("m"))
        stepped = labels.join(per_radio, on="radio_id", how="left").select(
            "radio_id",
            F.col("label").alias("_old"),
            F.least("label", F.coalesce("m", "label")).alias("label"),
        )
        # Pointer jumping: a label is itself a radio of the same group, so taking
        # the label's own label is also valid and shortens long chains quickly.
        hop = stepped.select(F.col("radio_id").alias("_via"), F.col("label").alias("_hop"))
        nxt = stepped.join(hop, stepped["label"] == hop["_via"], "left").select(
            "radio_id",
            F.least("label", F.coalesce("_hop", "label")).alias("label"),
            "_old",
        ).checkpoint(eager=True)
        moved = nxt.filter(F.col("label") < F.col("_old")).limit(1).count()
        labels = nxt.drop("_old")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, on="label").select("radio_id", F.col("label").alias("group_id"), "group_size")


# Reference SQL (DuckDB) of the jobs above, over views named after the tables.
# ``{current_users}`` is the current-registration CTE of :mod:`radiolog.plans.calls`.

INT32_TEXT_SQL = "TRY_CAST(nullif(regexp_extract({c}, '^[\\t\\n\\v\\f\\r ]*([+-]?[0-9]+)[\\t\\n\\v\\f\\r ]*$', 1), '') AS INTEGER)"

CURRENT_USERS_SQL = """
WITH {current_users} SELECT * FROM current_users
"""

USERS_AS_OF_SQL = """
SELECT radio_id, callsign, name, surname, city, state, country, remarks, updated_ts
FROM (SELECT *, row_number() OVER (PARTITION BY radio_id ORDER BY updated_ts DESC, id DESC) AS rn
      FROM id_history WHERE updated_ts <= TIMESTAMPTZ '{as_of}+00') WHERE rn = 1
"""

USER_BY_ID_SQL = """
WITH {current_users}
SELECT radio_id, callsign, name, city, state, country FROM current_users WHERE radio_id = {radio_id}
"""

CHANGED_ID_HISTORY_SQL = """
WITH per_radio AS (
  SELECT *, count(*) OVER w AS versions, max(updated_ts) OVER w AS newest
  FROM id_history WINDOW w AS (PARTITION BY radio_id))
SELECT * EXCLUDE (versions, newest) FROM per_radio
WHERE versions > 1 AND newest >= TIMESTAMPTZ '{start}+00'
ORDER BY radio_id, id
"""

RADIOS_WITH_CHANGES_SQL = """
SELECT radio_id, count(*) AS n_versions, min(updated_ts) AS first_ts, max(updated_ts) AS last_ts,
       count(DISTINCT callsign) AS n_callsigns
FROM id_history GROUP BY radio_id HAVING count(*) > 1
"""

CALLSIGN_RADIO_COUNTS_SQL = """
WITH {current_users}
SELECT callsign, count(*) AS n_radios, list(radio_id ORDER BY radio_id) AS radio_ids
FROM current_users WHERE callsign <> '' GROUP BY callsign
"""

LAST_HEARD_USERS_SQL = """
WITH {current_users},
heard AS (SELECT radio_id, max(time) AS last_heard FROM call_log WHERE radio_id > 0 GROUP BY radio_id)
SELECT h.radio_id, h.last_heard, u.callsign, u.name, u.surname, u.city, u.state, u.country, u.remarks
FROM heard h LEFT JOIN current_users u ON h.radio_id = u.radio_id
"""

ROSTER_SQL = """
WITH {current_users},
heard AS (SELECT radio_id, max(time) AS last_heard FROM call_log WHERE radio_id > 0 GROUP BY radio_id)
SELECT h.radio_id, u.callsign, u.name, u.city, u.state, u.country, h.last_heard
FROM heard h LEFT JOIN current_users u ON h.radio_id = u.radio_id
ORDER BY h.last_heard DESC, h.radio_id
"""

REGISTRY_ROWS_CTE = """
registry_rows AS (
  SELECT load_no, pos, loaded_at, {radio_id} AS radio_id, callsign,
         nullif(name, '') AS name, nullif(surname, '') AS surname, nullif(city, '') AS city,
         nullif(state, '') AS state, nullif(country, '') AS country, nullif(remarks, '') AS remarks
  FROM (SELECT DISTINCT * FROM registry_entries))
"""

REGISTRY_ROWS_SQL = """
WITH {registry_rows} SELECT * FROM registry_rows
"""

REGISTRY_REJECTS_CTE = """
registry_rejects AS (
  SELECT load_no, pos, radio_id, callsign,
         CASE WHEN {radio_id} IS NULL THEN 'bad_radio_id'
              WHEN callsign IS NULL OR length(callsign) > 16 THEN 'bad_callsign' END AS reason
  FROM (SELECT DISTINCT * FROM registry_entries)
  WHERE {radio_id} IS NULL OR callsign IS NULL OR length(callsign) > 16)
"""

REGISTRY_REJECTS_SQL = """
WITH {registry_rejects} SELECT * FROM registry_rejects
"""

REGISTRY_LOAD_DIFF_SQL = """
WITH {current_users}, {registry_rows},
snap AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY radio_id ORDER BY pos DESC) AS rn
                        FROM registry_rows WHERE load_no = {load_no} AND radio_id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(s.radio_id, u.radio_id) AS radio_id,
       CASE WHEN u.radio_id IS NULL THEN 'new'
            WHEN s.radio_id IS NULL THEN 'absent'
            WHEN coalesce(s.callsign, '') = coalesce(u.callsign, '') AND coalesce(s.name, '') = coalesce(u.name, '')
             AND coalesce(s.surname, '') = coalesce(u.surname, '') AND coalesce(s.city, '') = coalesce(u.city, '')
             AND coalesce(s.state, '') = coalesce(u.state, '') AND coalesce(s.country, '') = coalesce(u.country, '')
             AND coalesce(s.remarks, '') = coalesce(u.remarks, '') THEN 'same'
            ELSE 'changed' END AS status,
       u.callsign AS callsign_before, s.callsign AS callsign_after
FROM snap s FULL OUTER JOIN current_users u ON s.radio_id = u.radio_id
"""

RETIRED_IDS_SQL = """
WITH {current_users}, {registry_rows}, {registry_rejects},
newest AS (SELECT max(load_no) AS load_no FROM registry_entries
           WHERE load_no NOT IN (SELECT load_no FROM registry_rejects))
SELECT radio_id, callsign, updated_ts FROM current_users
WHERE (SELECT load_no FROM newest) IS NOT NULL
  AND radio_id NOT IN (SELECT radio_id FROM registry_rows
                       WHERE load_no = (SELECT load_no FROM newest) AND radio_id IS NOT NULL)
"""

ADDED_VERSIONS_CTE = """
valid_rows AS (SELECT * FROM registry_rows
               WHERE load_no NOT IN (SELECT load_no FROM registry_rejects) AND {load_filter}),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (
              PARTITION BY radio_id, callsign, coalesce(name, ''), coalesce(surname, ''), coalesce(city, ''),
                           coalesce(state, ''), coalesce(country, ''), coalesce(remarks, '')
              ORDER BY load_no, pos) AS rn FROM valid_rows) WHERE rn = 1),
added AS (
  SELECT CAST(load_no AS BIGINT) * 4294967296 + pos AS id, radio_id, callsign, name, surname, city, state,
         country, remarks, loaded_at AS updated_ts, load_no
  FROM firsts f
  WHERE NOT EXISTS (
    SELECT 1 FROM id_history h WHERE h.radio_id = f.radio_id AND h.callsign = f.callsign
      AND coalesce(h.name, '') = coalesce(f.name, '') AND coalesce(h.surname, '') = coalesce(f.surname, '')
      AND coalesce(h.city, '') = coalesce(f.city, '') AND coalesce(h.state, '') = coalesce(f.state, '')
      AND coalesce(h.country, '') = coalesce(f.country, '') AND coalesce(h.remarks, '') = coalesce(f.remarks, '')))
"""

LOAD_REGISTRY_SQL = """
WITH {registry_rows}, {registry_rejects}, {added_versions} SELECT * FROM added
"""

REPLAY_REGISTRY_LOADS_SQL = LOAD_REGISTRY_SQL

LOAD_REGISTRY_COUNTS_SQL = """
WITH {registry_rows}, {registry_rejects}, {added_versions},
loads AS (SELECT load_no, count(*) AS n_entries FROM (SELECT DISTINCT * FROM registry_entries) GROUP BY load_no)
SELECT l.load_no, l.n_entries, l.load_no NOT IN (SELECT load_no FROM registry_rejects) AS valid,
       (SELECT count(*) FROM added a WHERE a.load_no = l.load_no) AS n_added
FROM loads l
"""
