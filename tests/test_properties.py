"""Generated inputs: the column functions agree with the plain-Python reference
on many texts assembled from the pieces that matter (suffixes, aliases, signs,
exponents, white space, month names, daylight-saving edges)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from radiolog.functions import dmr_id, leading_number, loss_rate_value, talkgroup, whole_number, with_call_time
from tests import feed_reference as ref
from tests.compare import _close, _norm

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

TG_PIECES = ["Oregon", " 1", " 10", "~2", "-", "15", "-2", ".CC", ".cc", ".west", "I.84", "Idaho 1", "BC 1",
             "PNWR 2", "Audio Test 2", "SoCal 2", "\n", " ", "é", "Parrot 1", "x"]
NUM_PIECES = ["-", "+", "1", "0", "5", ".", "e", "E", "Infinity", " ", "%", "dBm", "n/a", " ", "\t", "x", "99"]
# Label pieces are made up for the test.
ID_PIECES = ["K7", "AAA", " ", "12", "3100001", "007", "99999999999", "٣", "-", "Unknown"]


def _texts(pieces):
    return st.lists(st.lists(st.sampled_from(pieces), max_size=7).map("".join), min_size=1, max_size=60)


@SETTINGS
@given(texts=_texts(TG_PIECES))
def test_talkgroup_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(talkgroup("d")).collect()]
    assert got == [ref.talkgroup(t) for t in texts]


@SETTINGS
@given(texts=_texts(ID_PIECES))
def test_dmr_id_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(dmr_id("d")).collect()]
    assert got == [ref.dmr_id(t) for t in texts]


@SETTINGS
@given(texts=_texts(NUM_PIECES))
def test_numbers_match_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    rows = df.select(leading_number("d"), loss_rate_value("d"), whole_number("d")).collect()
    for t, r in zip(texts, rows):
        want = (ref.lenient(t), ref.loss(t), ref.duration(t))
        assert _close(tuple(_norm(v) for v in r), tuple(_norm(v) for v in want)), (t, r, want)


MONTH_TEXT = st.sampled_from(["Jan", "feb", "MAR", "Apr", "Nov", "Dec", "Foo", "Mar", "nov"])
TIME_TEXT = st.builds(
    lambda h, m, s, frac, mon, d: f"{h:02d}:{m:02d}:{s:02d}{frac} {mon} {d}",
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 60),
    st.sampled_from(["", ".", ".1", ".123", ".1239", ".000001", ".123456789", ".1234567890"]),
    MONTH_TEXT, st.integers(0, 32),
)
EDGES = [dt.datetime(2024, 11, 3, 8, 31, tzinfo=dt.timezone.utc), dt.datetime(2024, 11, 3, 9, 31, tzinfo=dt.timezone.utc),
         dt.datetime(2024, 3, 10, 9, 59, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 10, 10, 1, tzinfo=dt.timezone.utc),
         dt.datetime(2025, 1, 1, 8, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 29, 20, 0, tzinfo=dt.timezone.utc)]
FETCHED = st.one_of(
    st.sampled_from(EDGES),
    st.datetimes(dt.datetime(2023, 1, 1), dt.datetime(2025, 12, 31)).map(lambda x: x.replace(tzinfo=dt.timezone.utc)),
)


@SETTINGS
@given(pairs=st.lists(st.tuples(TIME_TEXT, FETCHED), min_size=1, max_size=80))
def test_call_times_match_reference(spark, pairs):
    df = spark.createDataFrame(pairs, "t string, f timestamp")
    got = with_call_time(df, "t", "f", "time", "rolled").collect()
    for (text, fetched), r in zip(pairs, got):
        want, rolled = ref.call_time(text, fetched), ref.call_time(text, fetched, roll=True)
        assert _norm(r.time) == _norm(want), (text, fetched, r.time, want)
        assert _norm(r.rolled) == _norm(rolled), (text, fetched, r.rolled, rolled)
