"""Archives written and read back: payloads, digests, revisits and chunks."""

from __future__ import annotations

import base64
import hashlib
import random

from snapfold.llm import web_archive as wa
from snapfold.settings import new_work_dir
from snapfold.sources.storage import qualify


def test_round_trip(spark):
    long = "".join(random.Random(1).choices("ab\r\n é<", k=50_000))
    html = ["<p>a</p>", long, None, "", "<p>a</p>", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", long, "b", "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string").selectExpr("*", "1 AS first")
    for least in (0, 100):
        folder = qualify(spark, new_work_dir(spark, "archives"))
        rows = wa.read_archives(wa.write_archives(pages, folder, least), folder, chunk_bytes=1000).collect()
        for i, text in enumerate(html):
            own = sorted((r for r in rows if r.record_id == f"urn:page:{i}"), key=lambda r: r.chunk_no)
            payload, first = (text or "").encode(), html.index(text) if text else 2
            if first != i and len(payload) >= least:
                assert [(r.record_type, r.refers_to, len(r.data)) for r in own] == [("revisit", f"urn:page:{first}", 0)]
                continue
            assert b"".join(r.data for r in own) == payload and all(len(r.data) <= 1000 for r in own) and [r.last for r in own] == [False] * (len(own) - 1) + [True]
            assert own[-1].record_type == "response" and own[-1].digest_so_far == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_no_pages(spark):
    folder = qualify(spark, new_work_dir(spark, "archives"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert wa.read_archives(wa.write_archives(pages, folder), folder).count() == 0
