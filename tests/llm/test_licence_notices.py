import re

from radiolog.llm.licence_notices import NOTICES, PHRASES, document_licences, fuzzy_notices, licence_notices


def base(text):
    lowered = re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [
        (i, label)
        for label, phrase in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.encode().split()
    ]
    first, last = (min(places)[0], max(places)[0]) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted({x for _, x in places}))


def test_tables(spark, sf001, sf01, odd):
    for root in (sf001, sf01, odd):
        texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
        got = document_licences(spark, root).collect()
        assert sorted(((r.doc_id, *tuple(r)[1:6]) for r in got), key=str) == sorted(((d, *base(t)) for d, t in texts), key=str)
        assert all((r.score > 0) == bool(r.labels) and 0 <= r.score <= 1 for r in got)


def test_notices_with_errors():
    for label, notice in NOTICES.items():
        wrong = notice[:4] + "x" + notice[4:9] + notice[10:]  # one letter too many and one too few
        for text in (notice, notice.upper(), notice.replace(" ", "\n"), *([wrong] if len(notice) >= 20 else [])):
            found = fuzzy_notices(f"é some text. {text} and more")
            assert [x[0] for x in found] == [label], text
            assert found[0][3] == (2 if text == wrong else 0)
    assert fuzzy_notices("a licence to drive, released on friday; all kinds of rights") == []


def test_notices_close_together():
    wrong, right = "released under the mit licence", "released under the mit license"
    for texts in ((wrong, right), (right, wrong), (wrong, right, wrong)):
        found = fuzzy_notices(". ".join(texts))
        assert [(label, start, edits) for label, start, _, edits in found] == [("mit-notice", 32 * i, int(x == wrong)) for i, x in enumerate(texts)]


def test_edges(spark):
    rows = [(1, None), (2, ""), (3, "The MIT\nLicense"), (4, "mit"), (5, "license mit license"), (None, "x " * 50_000 + "apache-license")]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, labels string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licence_notices(df).collect()}
    assert got == {d: base(t) for d, t in rows}
    assert licence_notices(df.limit(0)).collect() == []
