"""Derived WARC records: linked to their response and readable as a file."""

import gzip
import re
import time

import pytest

from loanlens.llm import warc

PAGE = """<html><head><title>A &amp; B</title></head><body><h1>Hi</h1><script>no()</script>
<p>One <a href="/x?a=1&amp;b=2">link</a><a href='http://[bad'>odd</a></p></body></html>"""


def test_records_refer_to_their_response(spark):
    rows = [("<urn:uuid:1>", "http://a.example/p", "2024-01-02T03:04:05Z", "Server: x\r\nVia: y", PAGE, "kept"), (None,) * 6, (None,) * 6]
    table = spark.createDataFrame(rows, "response_id string, uri string, date string, headers string, body string, content_type string")
    made = warc.derive_records(table.withColumnRenamed("content_type", "note")).collect()
    assert len(made) == 2 * len(rows)
    metadata, conversion = sorted((r for r in made if r["note"] == "kept"), key=lambda r: r["warc_type"], reverse=True)
    assert metadata["refers_to"] == conversion["refers_to"] == "<urn:uuid:1>"
    assert conversion["content"] == "Hi\nOne linkodd"
    assert metadata["content"].splitlines() == ["title: A & B", "outlink: http://a.example/x?a=1&b=2", "outlink: http://[bad",
                                                "source-header: Server: x", "source-header: Via: y"]
    for r in (metadata, conversion):
        head, block = gzip.decompress(r["record"]).split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and b"WARC-Refers-To: <urn:uuid:1>" in head
        assert b"WARC-Date: 2024-01-02T03:04:05Z\r\n" in head
        assert block == r["content"].encode() + b"\r\n\r\n"
        assert warc.digest(r["content"].encode()) == r["block_digest"]
    assert len({r["record_id"] for r in made}) == 4
    assert warc.derive_records(table.limit(0)).count() == 0


def test_a_page_without_metadata_gets_its_own_id(spark):
    pages = spark.createDataFrame([(1, "http://a.example/p/q", PAGE, "x"), (2, None, "", "y")], "page_id long, uri string, body string, Record string")
    made = warc.derive_records(pages).orderBy("page_id", "warc_type").collect()
    assert [(r["page_id"], r["warc_type"]) for r in made] == [(1, "conversion"), (1, "metadata"), (2, "conversion"), (2, "metadata")]
    assert len({r["refers_to"] for r in made}) == 2 and made[2]["content"] == ""


def test_paths_join_to_their_host():
    page = "".join(f"<a href='{x}'>" for x in ("/a/b-c", "/a/../b", "//c.example/d", "e", "/f?g", "#h"))
    assert warc.links(page, "http://a.example:80/p/q") == [
        "http://a.example:80/a/b-c", "http://a.example:80/b", "http://c.example/d", "http://a.example:80/p/e",
        "http://a.example:80/f?g", "http://a.example:80/p/q#h"]


def test_every_record_has_all_required_fields(spark):
    pages = spark.createDataFrame([(PAGE, ""), (None, None), ("x", "2020-01-01T00:00:00Z")], "body string, date string")
    for date, expected in (("2024-05-06T07:08:09Z", b"2024-05-06T07:08:09Z"), (None, rb"20\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ")):
        for r in warc.derive_records(pages, date).collect():
            head = gzip.decompress(r["record"]).split(b"\r\n\r\n", 1)[0] + b"\r\n"
            for field in (b"WARC-Type: \\w+", b"WARC-Record-ID: <urn:uuid:[0-9a-f-]+>", b"Content-Length: \\d+",
                          b"WARC-Date: " + (b"2020-01-01T00:00:00Z" if r["content"] == "x" else b"(" + expected + b"|2020-01-01T00:00:00Z)")):
                assert re.search(b"\r\n" + field + b"\r\n", head), (field, head)


@pytest.mark.parametrize("piece", ["<a ", "<a href='", "<!-- ", "<script>", "<script ", "<head>", "<title>", "<title ", "<p ", "</", "<a href=x <", "<a><!--"])
def test_time_is_linear_in_unclosed_tags(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    warc.derive("<urn:uuid:1>", "http://a.example/", "", "", page)
    warc.derive("<urn:uuid:1>", "http://a.example/", "", "", page + ">")
    assert time.process_time() - start < 4


def test_hidden_parts():
    assert warc.plain_text("a<!-- b --> c<script>d</script >e<STYLE x>f</style><script>g") == "a c e g"
    assert warc.plain_text("<!-- a <script>b</script> c") == "<!-- a c"
    assert warc.plain_text("1 < 2 <b>and</b> 3 <") == "1 < 2 and 3 <"
