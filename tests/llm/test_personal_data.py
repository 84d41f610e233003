import hashlib
import random
import re

from radiolog.llm.personal_data import find_personal_data, personal_data, redact


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def exact_spans(text):
    """The four kinds with exact shapes, by Python's own matching."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m)]


def made_up_texts():
    """Random strings of characters that matter to the patterns, invented for the test."""
    rng = random.Random(3)
    parts = ["a", "é", "😀", "@", ".", "-", " ", "+1", "7", "12", "255", "256", "4111 1111 1111 1111", "4111111111111111", "\n", "_", "%", "(", ")", "x.y", "+49 30 123456", "1.2.3.4"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    return texts + [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8.9", "0000255.1.1.1", "9" * 5000, "a" * 30000 + "@", "a@" + "b." * 4000 + "c", "+1" + " " * 9000]


def test_exact_spans_equal_plain_matching(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x.kind, x.start, x.end) for x in r.pii if x.exact] for r in find_personal_data(df).collect()}
    for i, text in enumerate(texts):
        assert got[i] == exact_spans(text), repr(text)[:200]


def test_documents_table(spark, sf001, odd):
    for root in (sf001, odd):
        texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
        expected = []
        for r in texts:
            spans = exact_spans(r.text)
            listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
            expected.append((r.doc_id, *[sum(k == x[0] for x in spans) for k in ("email", "ip", "card", "phone")], hashlib.sha256(listed.encode()).hexdigest()))
        got = personal_data(spark, root).collect()
        assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(expected, key=str)
        assert any(r.n_email for r in got)
        secrets = sum(len(re.findall(r'token = "[0-9a-f]{40}"', r.text or "")) for r in texts)
        assert sum(r.spans.count("secret:") for r in got) >= secrets


def test_redaction_and_edges(spark):
    # All values are made up for the test.
    rows = [
        (1, "write to é.jo@mail.example.com or +1 (017) 555-7713, thanks", "x"),
        (2, "plain words only, version 2.10, year 2024", "x"),
        (3, None, None),
        (4, "", "x"),
        (5, "1.2.3.4", "x"),
        (6, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end', "x"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, pii string")
    got = {r.doc_id: r.text for r in redact(find_personal_data(df)).collect()}
    assert got == {1: "write to é[EMAIL] or [PHONE], thanks", 2: rows[1][1], 3: None, 4: "", 5: "[IP]", 6: 'token = "[SECRET]" end'}
    assert find_personal_data(df.limit(0)).collect() == []


def test_addresses_and_paths_are_no_secrets(spark):
    # Addresses, paths and keys are made up for the test.
    plain = [
        "see https://news.example.com/2024/12/31/city-council-approves-the-budget-of-2025 today",
        "https://shop.example.com/products/garden-chairs/folding-chair-blue-180x60/reviews?page=2",
        "open data/exports/2024-12-31/call_log_2024_12_31_part_00017 first",
        "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa and 1234-5678-1234-5678-1234-5678-1234-5678-99",
    ]
    keys = ['token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "api_key: sk-proj-9aX2bQ7rT5uW8yZ1cD4fG6hJ3kL0mN2p", "https://hooks.example.com/services/T0AB12CD/B9ZX87WV/aB3dE5fG7hI9jK1lM3nO5pQ7"]
    df = spark.createDataFrame(list(enumerate(plain + keys * 20)), "doc_id long, text string")
    got = {r.doc_id: [x.kind for x in r.pii] for r in find_personal_data(df).collect()}
    assert all("secret" not in got[i] for i in range(len(plain)))
    assert all("secret" in got[i] for i in range(len(plain), len(got)))
