"""WARC archives of web pages, and the capture index over them.

Spark writes the archives as text files whose line separator is the blank line
that ends a WARC record. A page whose payload was seen before becomes a revisit
record that refers to the page with the smallest page_id.

The index is an external merge: each archive yields a run of captures sorted by
URL key and time, runs are cut at common key boundaries, and for each key range
a loser tree merges the pieces of all runs. Ranges follow each other, so the
whole index is in order without any task holding more than one range.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from contrail.llm.tables import BROADCAST_BYTES, shared_folder, staged

FILE_BYTES = 16 << 20
RANGE_ROWS = 20_000
SAMPLE_KEYS = 20_000
END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Characters that a URL in a record's header cannot hold.
UNSAFE = [*map(chr, range(33)), "\x7f"]
NO_TIME = "1970-01-01T00:00:00Z"
CAPTURE = StructType()
for _name in ("url_key", "captured_at", "url", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset", "length"):
    CAPTURE.add(_name, "long" if _name in ("page_id", "payload_bytes", "refers_to", "offset", "length") else "string")
INDEX = StructType([StructField("key_range", IntegerType()), StructField("place", IntegerType()), *CAPTURE])
PIECE = StructType([StructField("key_range", IntegerType()), StructField("captures", ArrayType(CAPTURE))])


def digest32(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: 20 bits of the hex digest at a time make four characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html, optionally a captured_at text) to the new folder ``path``.

    A null html is an empty payload. Of equal payloads, all rows with the
    smallest page_id are responses and the others revisits; a null page_id
    counts as larger than any other. Control characters and blanks in URLs are
    percent-encoded in ``WARC-Target-URI``; ``Page-URL`` then keeps the URL as it
    was, percent-encoded once more. Other columns are left out.
    """
    payload = F.coalesce("html", F.lit(""))
    time = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(NO_TIME)
    rows = pages.select("page_id", "url", payload.alias("payload"), F.coalesce(time, F.lit(NO_TIME)).alias("time"), digest32(payload).alias("digest"))
    firsts = staged(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("payload")).alias("bytes")), "payloads")
    total = firsts.agg(F.sum("n").alias("rows"), F.sum("bytes").alias("bytes"), F.count_if(F.col("n") > 1).alias("repeated")).first()
    repeated = firsts.where("n > 1").select("digest", "first")
    if total["repeated"] * 100 <= BROADCAST_BYTES:
        repeated = F.broadcast(repeated)
    rows = rows.join(repeated, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    encoded = lambda url, characters: reduce(lambda u, c: F.replace(u, F.lit(c), F.lit(f"%{ord(c):02X}")), characters, url)
    target = encoded(F.col("url"), UNSAFE)
    original = F.when(target != F.col("url"), encoded(F.col("url"), ["%", *UNSAFE]))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
    size = len(http) + F.when(again, 0).otherwise(F.octet_length("payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _line("WARC-Refers-To", F.when(again, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        _line("WARC-Profile", F.when(again, SAME_PAYLOAD)),
        _line("WARC-Target-URI", target), _line("Page-URL", original), _line("WARC-Date", F.col("time")), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("Payload-Length", F.octet_length("payload")), F.lit("\r\nContent-Type: application/http; msgtype=response"), _line("Content-Length", size),
    )
    records = rows.select(F.concat(head, F.lit(END + http), F.when(again, "").otherwise(F.col("payload"))).alias("value"))
    mean = 1 + 500 + (total["bytes"] or 0) // max(1, total["rows"] or 0)
    records.write.option("lineSep", END).option("maxRecordsPerFile", max(1, FILE_BYTES // mean)).text(path)


def url_key(url: str | None) -> str:
    """Sort key that keeps a site together: host labels in reverse order, then the rest of the URL."""
    host, rest = re.match(r"(?:[A-Za-z][^:/?#]*:)?(?://)?([^/?#]*)(.*)", url or "", re.S).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + rest


def _order(capture: dict) -> tuple:
    page = capture["page_id"]
    return capture["url_key"], capture["captured_at"], page is None, page or 0


def records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, header fields and payload of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        stop = end + 4 + int(fields["Content-Length"])
        if version != "WARC/1.1" or data[stop : stop + 4] != b"\r\n\r\n":
            raise ValueError(f"no WARC record at byte {at}")
        yield at, stop + 4 - at, fields, data[data.index(b"\r\n\r\n", end + 4) + 4 : stop]
        at = stop + 4


def capture_run(name: str, data: bytes) -> list[dict]:
    """The sorted captures of one archive. A response whose payload does not fit its digest raises an error."""
    run = []
    page = lambda field: int(field[len("<urn:page:") : -1]) if field else None
    for offset, length, fields, payload in records(data):
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in {name} at byte {offset}")
        url = unquote_to_bytes(fields["Page-URL"]).decode() if "Page-URL" in fields else fields.get("WARC-Target-URI")
        size = len(payload) if fields["WARC-Type"] == "response" else int(fields["Payload-Length"])
        run.append({"url_key": url_key(url), "captured_at": fields["WARC-Date"], "url": url, "page_id": page(fields.get("WARC-Record-ID")), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")), "archive": name, "offset": offset, "length": length})
    return sorted(run, key=_order)


def merge_runs(runs: list[list], key: Callable) -> Iterator:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so the next winner takes one match per level."""
    k = len(runs)
    heads = [(0, key(r[0]), i) if r else (1, (), i) for i, r in enumerate(runs)]
    places, losers = [0] * k, [-1] * k
    for run in range(k):
        winner, node = run, (run + k) // 2
        while node and losers[node] >= 0:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[node] = winner
    while k and not heads[losers[0]][0]:
        run = losers[0]
        yield runs[run][places[run]]
        places[run] += 1
        heads[run] = (0, key(runs[run][places[run]]), run) if places[run] < len(runs[run]) else (1, (), run)
        winner, node = run, (run + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[0] = winner


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per archive."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield pa.RecordBatch.from_pylist([{"key_range": 0, "captures": capture_run(row["path"], row["content"])}], to_arrow_schema(PIECE))


def _cut(bounds: list[tuple]) -> Callable:
    """Cut each run at the boundaries; a row per run and range."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for captures in (row["captures"] for row in batch.to_pylist()):
                cuts = [0, *(bisect_left(captures, b, key=_order) for b in bounds), len(captures)]
                pieces = [{"key_range": i, "captures": captures[lo:hi]} for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]
                yield pa.RecordBatch.from_pylist(pieces, to_arrow_schema(PIECE))

    return run


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the pieces of each range, which arrive one after the other."""
    pieces = ((row["key_range"], row["captures"]) for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
    for key_range, group in groupby(pieces, key=lambda p: p[0]):
        merged = merge_runs([captures for _, captures in group], _order)
        yield pa.RecordBatch.from_pylist([{"key_range": key_range, "place": place, **c} for place, c in enumerate(merged)], to_arrow_schema(INDEX))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The capture index of a folder of archives: key_range and place give the global order, then the fields of ``CAPTURE``.

    Equal keys are ordered by page_id, null last. Boundaries come from about
    ``SAMPLE_KEYS`` keys, drawn by a hash of the capture's place so that archives
    of all sizes count alike; they balance the ranges and do not change the result.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = staged(archives.mapInArrow(_runs, PIECE), "capture-runs")
    total = runs.agg(F.coalesce(F.sum(F.size("captures")), F.lit(0))).first()[0]
    drawn = F.filter("captures", lambda c: F.pmod(F.xxhash64(c["archive"], c["offset"]), F.lit(max(1, total))) < SAMPLE_KEYS)
    keys = sorted(_order(r[0].asDict()) for r in runs.select(F.explode(drawn)).select(F.struct("col.url_key", "col.captured_at", "col.page_id")).collect())
    ranges = max(1, math.ceil(total / RANGE_ROWS)) if keys else 1
    bounds = [keys[len(keys) * i // ranges] for i in range(1, ranges)]
    pieces = runs.mapInArrow(_cut(bounds), runs.schema)
    return pieces.repartition(ranges, "key_range").sortWithinPartitions("key_range").mapInArrow(_merge, INDEX)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return their capture index."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = shared_folder(pages, "warc")
    write_archives(pages, path)
    return read_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "key_range", "place", "url_key", "captured_at", "archive", "offset", "length")
