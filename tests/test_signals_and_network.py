"""Signal periods, central stations and routes against plain Python, on the tables and on
small invented call logs."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from radiolog import schemas
from radiolog.functions import talkgroup
from radiolog.plans import signals

START = dt.datetime(2024, 9, 1, 22, tzinfo=dt.timezone.utc)


def stored_calls(spark, root):
    calls = spark.read.parquet(f"{root}/call_log.parquet")
    return calls.withColumn("talkgroup", talkgroup("dest_group")).orderBy("time", "id").collect()


@pytest.fixture()
def log(spark, tmp_path):
    """Writes calls given as (time, radio, repeater, site, rssi)."""

    def write(calls):
        rows = [(i, at, 1.0, f"P{peer}", peer, "R", radio, "Oregon", site, rssi, 0.0, "b") for i, (at, radio, peer, site, rssi) in enumerate(calls)]
        spark.createDataFrame(rows, schemas.CALL_LOG).write.parquet(f"{tmp_path}/call_log.parquet")
        return str(tmp_path)

    return write


def periods_by_hand(calls, shift, span):
    sites = defaultdict(lambda: defaultdict(list))
    for c in calls:
        if abs(c.rssi) < float("inf"):
            sites[c.site][c.time.date()].append(c.rssi)

    def divide(days):
        best = None
        for i in range(span, len(days) - span + 1):
            left, right = ([x for _, v in part for x in v] for part in (days[:i], days[i:]))
            a, b, m, n = len(left), len(right), sum(left) / len(left), sum(right) / len(right)
            gain = a * b / (a + b) * (m - n) ** 2
            if best is None or gain > best[0] + 1e-9:
                best = gain, i, abs(m - n)
        if best is None or best[2] < shift:
            values = [x for _, v in days for x in v]
            return [(days[0][0], days[-1][0], len(values), round(sum(values) / len(values), 6))]
        return divide(days[: best[1]]) + divide(days[best[1] :])

    return sorted((site, *p) for site, days in sites.items() for p in divide(sorted(days.items())))


def periods(df):
    return sorted((r.site, r.from_date, r.to_date, r.n_readings, round(r.mean_rssi, 6)) for r in df.collect())


def test_signal_periods_of_stored_calls(spark, sf01):
    assert periods(signals.site_signal_periods(spark, sf01)) == periods_by_hand(stored_calls(spark, sf01), 3, 14)


def test_signal_periods_with_several_changes(spark, log):
    rng = random.Random(5)
    levels = {"a": [-90, -100, -80, -80.5], "b": [-95], "c": [-70, -75, -70]}
    calls = [
        (START + dt.timedelta(days=10 * step + day, hours=hour), 1, 1, site, level + rng.choice([-1.0, 0.0, 1.5, float("nan")]))
        for site, steps in levels.items()
        for step, level in enumerate(steps)
        for day in range(10)
        for hour in range(rng.randint(0, 3))
    ]
    root = log(calls)
    got = periods(signals.site_signal_periods(spark, root, shift=2, span=4))
    assert got == periods_by_hand(stored_calls(spark, root), 2, 4)
    assert len([p for p in got if p[0] == "a"]) == 3 and len([p for p in got if p[0] == "b"]) == 1


def scores_by_hand(calls, pause=30):
    groups, answers = defaultdict(list), defaultdict(int)
    for c in calls:
        groups[c.talkgroup].append(c)
    for own in groups.values():
        end = before = None
        for c in own:
            length = round(c.duration * 1000) / 1000 if 0 <= c.duration <= 86_400 else 0
            if end is None or c.time > end + dt.timedelta(seconds=pause):
                before = None
            end = max(filter(None, (end, c.time + dt.timedelta(seconds=length))))
            if c.radio_id > 0:
                if before not in (None, c.radio_id):
                    answers[c.radio_id, before] += 1
                before = c.radio_id
    stations = sorted({s for pair in answers for s in pair})
    total = defaultdict(int)
    for (who, _), n in answers.items():
        total[who] += n
    score = {s: 1 / len(stations) for s in stations}
    for _ in range(300):
        spare = sum(score[s] for s in stations if not total[s]) / len(stations)
        following = {s: 0.15 / len(stations) + 0.85 * spare for s in stations}
        for (who, whom), n in answers.items():
            following[whom] += 0.85 * score[who] * n / total[who]
        score = following
    answered = defaultdict(int)
    for (_, whom), n in answers.items():
        answered[whom] += n
    return {s: (score[s], answered[s], total[s]) for s in stations}


def routes_by_hand(calls, support, pause=dt.timedelta(hours=2)):
    trips, last = defaultdict(list), {}
    for c in calls:
        if c.radio_id > 0 and c.peer_id > 0:
            if c.radio_id not in last or c.time - last[c.radio_id] > pause:
                trips[c.radio_id].append([])
            last[c.radio_id] = c.time
            trip = trips[c.radio_id][-1]
            if not trip or trip[-1] != c.peer_id:
                trip.append(c.peer_id)
    radios, times = defaultdict(set), defaultdict(set)
    for radio, own in trips.items():
        for k, trip in enumerate(own):
            for i in range(len(trip)):
                for j in range(i + 2, len(trip) + 1):
                    route = tuple(trip[i:j])
                    if len(set(route)) < len(route):
                        break
                    radios[route].add(radio)
                    times[route].add((radio, k))
    return {r: (len(radios[r]), len(times[r])) for r in radios if len(radios[r]) >= support}
