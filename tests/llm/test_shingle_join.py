import random
import re

from radiolog.llm.components import connected_components
from radiolog.llm.shingle_join import near_duplicate_components, near_duplicate_groups


def brute_force(rows, words, percent):
    sets = []
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
        sets.append((doc_id, grams))
    parent = {i: i for i, _ in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (a, x) in enumerate(sets):
        for b, y in sets[k + 1 :]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                parent[max(find(a), find(b))] = min(find(a), find(b))
    return {i: (len(s), find(i)) for i, s in sets}


def varied_texts(seed=5):
    """Made-up word sequences: copies, small edits, shared passages and short texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    texts = [None, "", "  \n", "One", "one", "one two", "one two three", "ONE two\tthree"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 90)) + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, start=10))


def as_dict(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_components_equal_all_pairs_comparison(spark):
    rows = varied_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in ((3, 90), (5, 80), (2, 60)):
        assert as_dict(near_duplicate_components(df, words, percent)) == brute_force(rows, words, percent)


def test_documents_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert as_dict(near_duplicate_groups(spark, sf001)) == brute_force(rows, 3, 90)


def test_empty_table_null_ids_and_repeated_ids(spark):
    schema = "doc_id long, text string, component_id string"
    assert near_duplicate_components(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f", "x"), (1, "a b c d e f", "x"), (1, "p q r s t u", "x"), (2, "p q r s t u", None)]
    got = near_duplicate_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted(((r.doc_id or 0), r.component_id) for r in got if r.doc_id) == [(1, 1), (1, 1), (2, 1)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_connected_components_of_chains_and_cycles(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 102), (102, 101), (101, 100), (7, 7), (None, 3), (200, 205), (203, 205)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 200: 200, 203: 200, 205: 200}
