import numpy as np

from radiolog.llm.neighbour_graph import near_duplicate_embeddings, near_duplicate_vectors


def brute_force(rows, threshold=0.95):
    good = {}
    for i, x in rows:
        if i is not None and x and all(v is not None and np.isfinite(v) for v in x) and any(x):
            good[i] = np.array(x, dtype=float) / np.linalg.norm(x)
    links = {i: [j for j, y in good.items() if j != i and len(x) == len(y) and x @ y >= threshold] for i, x in good.items()}
    result = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            for j in links.get(todo.pop(), []):
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        result[i] = (len(links.get(i, [])), min(seen, key=lambda v: -1 if v is None else v))
    return result


def as_dict(df):
    rows = df.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows if r.vec_id is not None)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


def test_groups_of_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(300)]
    for size in (1, 2, 5, 40, 700):  # the last group needs several blocks
        base = rng.normal(size=16)
        rows += [(len(rows) + k, (base * rng.uniform(0.1, 9) + rng.normal(size=16) * 0.02).tolist()) for k in range(size)]
    chain = [np.cos(a) * np.eye(16)[0] + np.sin(a) * np.eye(16)[1] for a in np.arange(0, 1.5, 0.25)]
    rows += [(len(rows) + k, x.tolist()) for k, x in enumerate(chain)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows += [(len(rows) + k, x) for k, x in enumerate(odd)]
    df = spark.createDataFrame([(i, x, "extra") for i, x in rows], "vec_id long, embedding array<double>, near string")
    got, expected = as_dict(near_duplicate_vectors(df)), brute_force(rows)
    assert got.keys() == expected.keys()
    assert got == expected


def test_links_between_groups_of_copies(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=32).tolist()) for i in range(200)]
    for _ in range(10):  # two groups with a cosine of 0.96 between them, each larger than a neighbour list
        one, other = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        for base in (one, 0.96 * one + 0.28 * other):
            rows += [(len(rows) + k, (base + rng.normal(size=32) * 1e-4).tolist()) for k in range(12)]
            rows += [(len(rows) + k, base.tolist()) for k in range(3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert as_dict(near_duplicate_vectors(df)) == brute_force(rows)


def test_few_links_in_a_large_table(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(12_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for k in range(0, 120, 2):  # pairs just above the threshold, without other neighbours
        across = x[k + 1] - (x[k + 1] @ x[k]) * x[k]
        x[k + 1] = 0.951 * x[k] + np.sqrt(1 - 0.951**2) * across / np.linalg.norm(across)
    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = as_dict(near_duplicate_vectors(df))
    assert {i: v for i, v in got.items() if v[0]} == {k: (1, k - k % 2) for k in range(120)}


def test_vectors_that_share_a_direction(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(6_000, 32)) / np.sqrt(32) + 1.8 * np.eye(32)[0]  # mean cosine about 0.76
    for first in range(0, 600, 6):
        x[first + 1 : first + 6] = x[first] + rng.normal(size=(5, 32)) * 0.05
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = as_dict(near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    assert sum(got[i][0] for i in got) >= 0.98 * links.sum() > 0
    assert all(got[i][0] <= links[i] for i in got)


def test_tables(spark, odd):
    rows = {(r.vec_id, tuple(r.embedding) if r.embedding else None) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()}
    assert as_dict(near_duplicate_embeddings(spark, odd)).keys() == {i for i, _ in rows}


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
