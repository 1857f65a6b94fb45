"""WARC round trips and vector search on small made-up rows."""

from __future__ import annotations

import gzip
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from riverclimate.llm import vectors, warc


def test_pages_come_back_from_their_archives(spark):
    # Made-up pages: copies, empty and NULL payloads, a payload that looks like a record end, no URL.
    html = ["<p>é</p>", "<p>é</p>", "<p>é</p>", "", None, "a\r\n\r\nWARC/1.1\r\n\r\n", "x" * 300_000]
    rows = [(2 ** 60 + i, None if i == 5 else f"http://a.test/{i} b", h, "extra") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    got = {r["page_id"]: r for r in warc.archived_pages(pages).collect()}
    assert len(got) == len(rows)
    for page, _, text, _ in rows:
        raw = (text or "").encode()
        same = max(p for p, _, t, _ in rows if (t or "") == (text or ""))
        r = got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), warc.payload_digest(raw))
        assert (r["record_type"], r["refers_to"]) == (("response", None) if same == page else ("revisit", same))
        assert r["payload"] is None if same != page else bytes(r["payload"]) == raw
    assert warc.archived_pages(pages.limit(0)).count() == 0
    large = {r["page_id"]: r["record_type"] for r in warc.archived_pages(pages, min_revisit_bytes=100).collect()}
    assert set(large.values()) == {"response"}


def test_archives_take_less_room_than_the_pages(spark, scratch_dir):
    # Made-up pages that repeat themselves, as markup does.
    html = ["".join(f"<li class='item'>{i * j}</li>" for j in range(500)) for i in range(20)]
    folder = Path(scratch_dir, "archives")
    index = warc.write_archives(spark.createDataFrame(list(enumerate(html)), "page_id long, html string").withColumn("url", F.lit("http://a.test")), str(folder))
    files = list(folder.glob("*.warc.gz"))
    assert sum(f.stat().st_size for f in files) < sum(map(len, html)) / 2
    records = b"".join(gzip.decompress(f.read_bytes()) for f in files)
    assert records.count(b"WARC/1.1\r\n") == index.count() == 20
    r = index.where("page_id = 7").first()
    alone = gzip.decompress((folder / r["archive"]).read_bytes()[r["offset"]:r["offset"] + r["length"]])
    assert warc.parse_record(alone)["payload"] == html[7].encode()


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, size=(1500, 1))
    data[200:700] = data[200]  # one vector holds a third of the rows
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 12), (5003, [float("nan")] * 12), (5004, [None] * 12), (None, [1.0] * 12), (5005, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vectors.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1500, 20))
    found = 0
    for q, near in got.items():
        near.sort()
        assert [n for n, _, _ in near] == list(range(1, 11))
        scores = data @ data[q]
        assert all(abs(scores[i] - s) < 1e-9 for _, i, s in near)
        best = [i for i in np.lexsort([np.arange(1500), -scores.round(9)]) if i != q][:10]
        found += len(set(best) & {i for _, i, _ in near})
    assert found >= 0.9 * 10 * len(got)
    assert vectors.nearest_vectors(df.limit(0), F.lit(True)).count() == 0
