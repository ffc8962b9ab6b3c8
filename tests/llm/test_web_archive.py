"""Archives read back through their index. All pages are made up for the tests."""

import base64
import hashlib

from cohortspark.llm import web_archive
from cohortspark.llm.web_archive import archive_and_read, url_key
from cohortspark.session import scratch_path


def test_url_keys():
    assert url_key("https://www.Example.com:8080/a b?q=1") == "com,example)/a%20b?q=1"
    assert url_key("http://a.example.com") == "com,example,a)/"
    assert url_key(None) == ")/"
    assert "\n" not in url_key("http://[bad\n\t/x")


def test_pages_come_back(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    pages = [(n, f"http://site{n % 7}.example.org/p{n % 11}", ["", None, "<p>é</p>", f"<p>{n}</p>", "\r\n\r\nx" * 50][n % 5]) for n in range(100)]
    pages += [(200, None, "<p>é</p>"), (201, "http://site1.example.org/p1", "y" * 300_000), (201, "http://site1.example.org/p1", "y" * 300_000)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, offset int").repartition(3)
    found = archive_and_read(table, "file://" + scratch_path(spark, "archive")).collect()
    first = {}
    for page, _, html in pages:
        first[html or ""] = min(first.get(html or "", page), page)
    expected = []
    for page, _, html in pages:
        data = (html or "").encode()
        new = first[html or ""] == page
        expected.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if new else "revisit", None if new else first[html or ""], data if new else None))
    assert sorted((tuple(r) for r in found), key=str) == sorted(expected, key=str)


def test_no_pages(spark):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_and_read(table, "file://" + scratch_path(spark, "archive")).count() == 0
