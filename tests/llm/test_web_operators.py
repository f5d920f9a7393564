"""Web archive and URL filter on small made-up pages."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib

from refinery.llm import url_filter, web_archive

PAGES = [(1, "http://a/", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (3, None, None), (4, "http://c/", ""), (5, "http://d/", "x\r\n\r\ny"), (5, "http://d/", "x\r\n\r\ny")]


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    rows = {r.page_id: r for r in web_archive.archive_report(spark, f"{tmp_path}/archive").collect()}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        last = max(p for p, _, h in PAGES if (h or "") == (html or ""))
        assert tuple(rows[page_id])[1:] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                                            "response" if last == page_id else "revisit", None if last == page_id else last)
    for r in web_archive.read_records(spark, f"{tmp_path}/archive").collect():
        length = int(bytes(r.header).split(b"\r\nContent-Length: ")[1].split(b"\r\n")[0])
        http = bytes(r.header).split(b"\r\n\r\n", 1)[1]
        assert length == len(http) + (len(r.payload) if r.record_type == "response" else 0)


def test_entries_hold_from_their_day_until_the_next(spark):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = spark.createDataFrame([("bad.com", "block", day(10)), ("bad.com", "remove", day(200)), ("ok.bad.com", "allow", day(50)), (None, "block", day(1)),
                                     ("bad.com", "block", None)], "domain string, action string, listed_on timestamp")
    cases = [("http://bad.com/", 9, True), ("http://bad.com/x", 10, False), ("https://u@www.BAD.com:80/", 199, False), ("http://bad.com", 200, True),
             ("http://ok.bad.com", 49, False), ("http://ok.bad.com", 50, True), ("http://notbad.com", 60, True), (None, 60, True), ("no url", 60, True), ("http://bad.com/", None, True)]
    captures = spark.createDataFrame([(i, u, None if d is None else day(d)) for i, (u, d, _) in enumerate(cases)], "page_id long, url string, fetched_at timestamp")
    rows = {r.page_id: r.kept for r in url_filter.filter_urls(captures, entries).collect()}
    assert rows == {i: kept for i, (_, _, kept) in enumerate(cases)}
    assert url_filter.filter_urls(captures.filter("false"), entries).collect() == []
