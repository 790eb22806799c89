"""Web archives: exact round trips and a globally ordered index."""

import base64
import hashlib
import random

from contrail.llm.tables import shared_folder
from contrail.llm.warc import archived_pages, merge_runs, read_index, records, url_key, write_archives


def want(pages):
    first = {}
    for page, html in pages:
        key = html or ""
        known = first.get(key)
        first[key] = page if known is None else known if page is None else min(known, page)
    out = []
    for page, html in pages:
        data, origin = (html or "").encode(), first[html or ""]
        again = page != origin
        out.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", origin if again else None))
    return sorted(out, key=str)


def test_merge_equals_a_sort():
    rng = random.Random(4)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(30))) for _ in range(k)]
        assert list(merge_runs(runs, lambda x: (x,))) == sorted(sum(runs, []))


def test_pages(spark, odd_dir, mid_dir):
    for folder in (odd_dir, mid_dir):
        pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()
        assert sorted((tuple(r)[:5] for r in archived_pages(spark, folder).collect()), key=str) == want(pages)


def test_odd_pages_and_order(spark, monkeypatch):
    monkeypatch.setattr("contrail.llm.warc.RANGE_ROWS", 7)
    htmls = [None, "", "same", "a\r\n\r\nWARC/1.1\r\nb\r\n\r\n", "same", "é\n" * 30_000, "same", "\r\n\r\n"]
    rows = [(i, f"http://h{i % 3}.B.test/x y%20\r\n{i}" if i else None, htmls[i % 8], f"2024-01-0{1 + i % 5}T00:00:00Z", "x") for i in range(40)]
    rows += [(None, "http://a.test/", "same", None, "x"), (2, "http://a.test/", "same", None, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at string, digest string").repartition(5)
    path = shared_folder(pages, "warc")
    write_archives(pages, path)
    index = [r.asDict() for r in read_index(spark, path).collect()]
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in index), key=str) == want([(r[0], r[2]) for r in rows])
    index.sort(key=lambda r: (r["key_range"], r["place"]))
    keys = [(r["url_key"], r["captured_at"]) for r in index]
    assert keys == sorted(keys) and len({r["key_range"] for r in index}) > 3
    assert sorted((str(r["page_id"]), r["url"]) for r in index) == sorted((str(r[0]), r[1]) for r in rows)
    one = index[5]
    with open(one["archive"].removeprefix("file:"), "rb") as f:  # the index points at single records
        f.seek(one["offset"])
        (_, length, fields, payload), = records(f.read(one["length"]))
    assert length == one["length"] and fields["WARC-Type"] == one["record_type"]
    empty = shared_folder(pages, "warc")
    write_archives(pages.limit(0), empty)
    assert read_index(spark, empty).count() == 0


def test_many_small_archives_give_even_ranges(spark, monkeypatch):
    """Made-up pages, three to an archive; the sample of keys is much smaller than the number of archives."""
    monkeypatch.setattr("contrail.llm.warc.RANGE_ROWS", 100)
    monkeypatch.setattr("contrail.llm.warc.SAMPLE_KEYS", 200)
    pages = spark.range(0, 900, 1, 300).selectExpr("id page_id", "concat('http://', 'abc', id % 3, '.test/', id) url", "concat('page ', id) html")
    path = shared_folder(pages, "warc")
    write_archives(pages, path)
    ranges = [r["count"] for r in read_index(spark, path).groupBy("key_range").count().collect()]
    assert sum(ranges) == 900 and len(ranges) == 9 and max(ranges) < 250


def test_headers_keep_encoded_urls(spark):
    """Other readers find the URL as it was; one with blanks is encoded once and comes back unchanged."""
    urls = ["http://a.test/x%20y?q=%C3%A9", "http://a.test/x y%20z"]
    pages = spark.createDataFrame([(i, u, "same") for i, u in enumerate(urls)], "page_id long, url string, html string").coalesce(1)
    path = shared_folder(pages, "warc")
    write_archives(pages, path)
    heads = [fields for row in spark.read.format("binaryFile").load(path).collect() for _, _, fields, _ in records(bytes(row.content))]
    assert sorted(f["WARC-Target-URI"] for f in heads) == ["http://a.test/x%20y%20z", urls[0]]
    assert ["WARC-Profile" in f for f in heads] == [f["WARC-Type"] == "revisit" for f in heads]
    assert sorted(r.url for r in read_index(spark, path).collect()) == sorted(urls)


def test_url_key():
    assert url_key("https://www.Example.com/a?b") == "com,example,www)/a?b"
    assert url_key(None) == ")"
