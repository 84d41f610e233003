import itertools
import random
from collections import defaultdict

from radiolog.llm.length_buckets import optimal_buckets, pack_by_length, training_batches


def padding(lengths, ends):
    return sum(min(e for e in ends if e >= n) - n for n in lengths)


def test_buckets_have_the_least_padding():
    rng = random.Random(1)
    for _ in range(20):
        lengths = [rng.randint(1, 25) for _ in range(60)]
        distinct = sorted(set(lengths))
        ends = optimal_buckets([(n, lengths.count(n), n * lengths.count(n)) for n in distinct], 3)
        best = min(padding(lengths, (*c, distinct[-1])) for c in itertools.combinations(distinct[:-1], 2))
        assert padding(lengths, ends) == best and len(ends) <= 3
    assert optimal_buckets([], 4) == [] and optimal_buckets([(5, 2, 10)], 4) == [5]


def check(rows, batch_tokens, buckets):
    batches = defaultdict(list)
    for r in rows:
        assert r.n_tokens <= r.bucket_tokens
        batches[r.bucket_tokens, r.batch].append(r.slot)
    assert len({b for b, _ in batches}) <= buckets
    assert all(bucket == max(1, *(r.n_tokens for r in rows if r.bucket_tokens == bucket)) for bucket in {b for b, _ in batches})
    last = {b: max(k for c, k in batches if c == b) for b, _ in batches}
    for (bucket, batch), slots in batches.items():
        room = max(1, batch_tokens // bucket)
        assert sorted(slots) == list(range(len(slots))) and len(slots) <= room
        assert len(slots) == room or batch == last[bucket]


def test_every_batch_but_the_last_of_a_bucket_is_full(spark, sf01):
    rng = random.Random(2)
    rows = [(i % 2900, int(rng.paretovariate(1) * 20), "x") for i in range(30_000)] + [(None, None, "x"), (None, 7, "x"), (-5, 0, None)]
    got = pack_by_length(spark.createDataFrame(rows, "doc_id long, n_tokens long, batch string"), 8, 4096).collect()
    assert len(got) == len(rows)
    check(got, 4096, 8)
    got = training_batches(spark, sf01).collect()
    assert len({r.doc_id for r in got}) == spark.read.parquet(f"{sf01}/documents.parquet").count() == len(got)
    check(got, 65_536, 16)


def test_empty_table(spark):
    assert pack_by_length(spark.createDataFrame([], "doc_id long, n_tokens long")).collect() == []
