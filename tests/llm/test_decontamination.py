import hashlib
import re

from radiolog.llm.decontamination import benchmark_contamination, find_benchmark_passages


def words(text):
    lowered = re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(documents, benchmark):
    windows = {}
    for item, text in benchmark:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    result = []
    for doc_id, text in documents:
        w, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    items |= windows[tuple(w[i : i + n])]
        result.append((doc_id, len(w), len(hit), tuple(sorted(str(x) for x in items if x is not None))))
    return sorted(result, key=str)


def rows_of(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in df.collect()), key=str)


def test_tables(spark, sf001, sf01, odd):
    for root in (sf001, sf01, odd):
        documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
        benchmark = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
        expected = brute_force(documents, benchmark)
        assert any(x[2] for x in expected)
        got = benchmark_contamination(spark, root).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got), key=str) == sorted(
            ((d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, n, h, i in expected), key=str
        )


def test_edges(spark):
    long = " ".join(f"w{i}" for i in range(25))
    benchmark = [(1, long), (2, "Short item"), (2, "Short item"), (3, None), (4, "..."), (None, "no id here"), (10, "Été École"), (5, long)]
    documents = [
        (1, f"x {long.upper()} y {long}"),
        (2, "a short-ITEM, short item short"),
        (2, "another text under the same id: no id here"),
        (3, None),
        (4, ""),
        (None, "été École Été école Été École"),
        (6, " ".join(f"w{i}" for i in range(9))),
        (7, " ".join(f"w{i} w{i + 1}" for i in range(0, 24, 2)) + " filler" * 5000),
        (8, " ".join(f"w{24 - i}" for i in range(25))),
    ]
    schema = "doc_id long, text string, term string"
    df = spark.createDataFrame([(*d, "extra") for d in documents], schema)
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    found = find_benchmark_passages(df, items)
    assert rows_of(found) == brute_force(documents, benchmark)
    assert {r.doc_id: r.n_near_items for r in found.collect()}[8] == 2  # all words, but in reverse order
    assert rows_of(find_benchmark_passages(df, items.limit(0))) == brute_force(documents, [])
    assert find_benchmark_passages(df.limit(0), items).collect() == []
