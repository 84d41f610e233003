import base64
import gzip
import hashlib
import time

from radiolog.llm.warc_derivatives import derive as derive_record
from radiolog.llm.warc_derivatives import derived_records, page_text, read_record, write_record

PAGE = (
    '<!DOCTYPE html><html lang="fr"><head><title>Caf&eacute; &amp; thé</title><style>p{}</style></head>'
    "<body><h1>Un</h1><script>var a='<p>no</p>';</script><p>deux&nbsp; trois<br>quatre</p><!-- no --><b>c</b>inq 3 < 4</body></html>"
)


def response(body, headers="Content-Type: text/html; charset=utf-8", **more):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    head = {"WARC-Type": "response", "WARC-Record-ID": "<urn:x:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2025-01-01T00:00:00Z"}
    return write_record(head | more, block)


def derive(spark, records):
    df = spark.createDataFrame([(r, "extra") for r in records], "record binary, record_type string")
    return derived_records(df).collect()


def test_round_trip_links_and_digests(spark):
    rows = {r.record_type: r for r in derive(spark, [response(PAGE.encode())])}
    text = "Un\ndeux trois\nquatre\ncinq 3 < 4"
    assert rows["conversion"].content == text == page_text(PAGE)
    for kind, r in rows.items():
        headers, block = read_record(bytes(r.record))
        assert headers["warc-type"] == kind and headers["warc-refers-to"] == "<urn:x:1>" == r.source_id
        assert headers["warc-block-digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert headers["warc-target-uri"] == "http://a.example/" and block.decode() == r.content
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(PAGE.encode()).digest()).decode()
    about = dict(line.split(": ", 1) for line in rows["metadata"].content.splitlines())
    assert about["title"] == "Café & thé" and about["language"] == "fr" and about["source-content-type"].startswith("text/html")


def test_encodings(spark):
    body = PAGE.encode("latin-1")
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in (body[:50], body[50:])) + b"0\r\n\r\n"
    sent = [
        response(body, "Content-Type: text/html; charset=latin-1"),
        response(chunked, "Content-Type: text/html; charset=latin-1\r\nTransfer-Encoding: chunked"),
        response(gzip.compress(PAGE.encode()), "Content-Type: text/html\r\nContent-Encoding: gzip"),
    ]
    assert {r.content for r in derive(spark, sent) if r.record_type == "conversion"} == {page_text(PAGE)}


def test_compressed_bodies(spark):
    # damaged and unreadable bodies are made up for this test
    def found(body, encoding="gzip"):
        rows = derive(spark, [response(body, f"Content-Type: text/plain\r\nContent-Encoding: {encoding}")])
        return {r.record_type: r.content for r in rows}.get("conversion"), {r.error for r in rows}

    one, two = gzip.compress(b"one "), gzip.compress(b"two")
    assert found(one + two) == ("one two", {None})
    assert found(gzip.compress(one + two), "gzip, gzip") == ("one two", {None})
    assert found(one + two[:-8]) == ("one two", {"compressed body ends early"})
    assert found(one + b"rest") == ("one ", {"compressed body is followed by other bytes"})
    assert found(b"\x0b\x01\x80abc\x03", "br") == (None, {"unknown content encoding br"})


def test_odd_records(spark):
    good = response(b"")
    assert [r.content for r in derive(spark, [good]) if r.record_type == "conversion"] == [""]
    assert len(derive(spark, [good, good])) == 4
    bad = derive(spark, [None, b"", b"nonsense", good[:-20], write_record({"WARC-Type": "response"}, b"no http")])
    assert [r.record_type for r in bad] == ["unreadable"] * 5 and all(r.error for r in bad)
    assert derive(spark, [write_record({"WARC-Type": "request"}, b"GET / HTTP/1.1\r\n\r\n")]) == []
    assert derive(spark, []) == []
    long = "<p>" + "<" * 100_000 + "a b " * 100_000 + "</p>"
    assert len(derive(spark, [response(long.encode())])) == 2


def test_damaged_pages_take_no_longer_than_others():
    # pages of elements, comments and tags without an end, made up for this test
    began = time.monotonic()
    for piece in ("<style>", "<!--", "<title>x", "<p ", "<script", "<html a ", "<style>a</style ", "<b>", "<b <p>", "&amp", "</head>"):
        page = piece * (1_000_000 // len(piece))
        assert len(derive_record(response(page.encode()))) == 2
    assert time.monotonic() - began < 60


def test_hidden_elements():
    page = "a<style>b<style>c</style>d<script x>e<!--f</SCRIPT >g-->h<!--i<script>j</script>k-->l<head>m</heading>n"
    assert page_text(page) == "a d g-->h lmn"
