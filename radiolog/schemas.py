"""Fixed schemas of every table and capture the jobs read or write.

Readers always pass these schemas, so no job depends on schema inference and a
column that changes type fails loudly at the scan.
"""

from pyspark.sql import types as T

FRAMES = T.StructType([
    T.StructField("cbridge", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CALL_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("duration", T.FloatType()),
    T.StructField("source_peer", T.StringType()),
    T.StructField("peer_id", T.IntegerType()),
    T.StructField("source_radio", T.StringType()),
    T.StructField("radio_id", T.IntegerType()),
    T.StructField("dest_group", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("rssi", T.DoubleType()),
    T.StructField("loss_rate", T.DoubleType()),
    T.StructField("cbridge", T.StringType()),
])

# The call table as this package writes it: no insertion id, the derived talkgroup,
# and the UTC call date as the partition column.
CALLS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("duration", T.FloatType()),
    T.StructField("source_peer", T.StringType()),
    T.StructField("peer_id", T.IntegerType()),
    T.StructField("source_radio", T.StringType()),
    T.StructField("radio_id", T.IntegerType()),
    T.StructField("dest_group", T.StringType()),
    T.StructField("talkgroup", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("rssi", T.DoubleType()),
    T.StructField("loss_rate", T.DoubleType()),
    T.StructField("cbridge", T.StringType()),
    T.StructField("call_date", T.DateType()),
])

CALL_COLUMNS = [f.name for f in CALLS.fields]
CALL_KEY = ["time", "source_peer", "source_radio", "dest_group"]

CURSOR_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cbridge", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("update_number", T.IntegerType()),
])

# Requests that the ingest sent to the bridges.
POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("cbridge", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("asked_number", T.LongType()),
    T.StructField("answered_at", T.TimestampType()),
])

# Registry snapshots as published, one JSON document per row.
REGISTRY_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("document", T.StringType()),
])

# Cursor rows as an ingest appends them.
INGEST_LOG = T.StructType([
    T.StructField("cbridge", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("update_number", T.IntegerType()),
])

USER_ATTRIBUTES = ["callsign", "name", "surname", "city", "state", "country", "remarks"]
OPTIONAL_ATTRIBUTES = ["name", "surname", "city", "state", "country", "remarks"]
VERSION_COLUMNS = ["radio_id"] + USER_ATTRIBUTES

ID_HISTORY = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("radio_id", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in USER_ATTRIBUTES]
    + [T.StructField("updated_ts", T.TimestampType()), T.StructField("load_no", T.IntegerType())]
)
HISTORY_COLUMNS = [f.name for f in ID_HISTORY.fields]

REGISTRY_ENTRIES = T.StructType(
    [
        T.StructField("load_no", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("pos", T.LongType()),
        T.StructField("radio_id", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in USER_ATTRIBUTES]
)

CALL_REJECTS = T.StructType([
    T.StructField("cbridge", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])
