import hashlib
import random
import re

from radiolog.llm.fill_in_middle import fill_in_middle, infilled_documents, restored_texts


def expected(doc_id, text):
    """One text rearranged with plain string operations."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    """Made-up texts, some with marks, broken marks or characters of two to four bytes."""
    rng = random.Random(3)
    pieces = ["word", "Zürich", " ", "\n", "é", "漢字", "🙂", "<", ">", "P>", "<S", "42", "a", "ǅ", "́", "\0"]
    texts = [None, "", " ", "<P>", "x<S>y", "<M", "a", "é", "<", "P>", "<<P", "word " * 60_000, "🙂" * 90_000]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400)]
    return texts


def test_rearranged_and_restored_texts(spark):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts())] + [(None, "no id here", "x"), (14, "twice", None), (14, "twice", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = restored_texts(fill_in_middle(df)).collect()
    want = [(i, *expected(i, t), t or "") for i, t, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_outputs_without_their_marks_stay(spark):
    df = spark.createDataFrame([("psm", "<P>a<S>b"), ("spm", None), (None, "<P>a<S>b<M>c"), ("psm", "<P>a<S>b<M>c")], "form string, output string")
    assert [r.restored for r in restored_texts(df).collect()] == ["<P>a<S>b", "", "<P>a<S>b<M>c", "acb"]


def test_documents_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {(d.doc_id, *(e := expected(d.doc_id, d.text))[:4], sha(e[4]), sha(d.text or "")) for d in docs}
    assert {tuple(r) for r in infilled_documents(spark, sf001).collect()} == want


def test_empty_table(spark):
    assert restored_texts(fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
