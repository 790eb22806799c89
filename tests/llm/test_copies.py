"""Exact copies against a plain dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from contrail.llm.copies import drop_copies, find_copies

SCHEMA = "doc_id long, text string, kept string, row int"


def _expected(rows):
    groups = defaultdict(list)
    low = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    for r in rows:
        groups[low(r[1])].append(r[0])
    size = lambda i: (i is not None, i or 0)
    return sorted(((i, max(ids, key=size), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids), key=str)


def _check(spark, rows):
    out = find_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out), key=str) == _expected(rows)
    kept = [r for r in out if r.kept]
    assert len(kept) == len({r.text_sha256 for r in out}) == len({r.text_sha256 for r in kept})
    assert all(r.doc.doc_id == r.keep_id for r in kept)


def test_odd_rows(spark):
    """Made-up texts: null, empty, case, accents, ends on the borders of steps, repeated rows and columns named like the results."""
    long = "Wörter und mehr " * 5000
    texts = [None, "", "A b", "a B", "É", "é", " a b", "a" * 63, "a" * 64, "a" * 65, "a" * 576, "A" * 576, "a" * 577, long, long.upper().replace("Ö", "ö"), long + ".", long[:-1] + ".", long + "!"]
    rows = [(i, t, "mine", 7) for i, t in enumerate(texts)] + [(100, "A b", "mine", 7)] * 3 + [(None, "a b", None, None), (None, None, None, None), (None, "only", None, None)]
    _check(spark, rows)


def test_large_groups(spark):
    """Many copies, and many texts that differ late only."""
    same = "the same words again " * 40
    rows = [(i, same + (str(i) if i % 3 == 0 else ""), "x", i) for i in range(600)]
    _check(spark, rows)


def test_whole_rows_stay(spark):
    rows = [(1, "One", "a", 1), (2, "one", "b", 2), (3, "two", None, 3)]
    got = drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "kept", "row"]
    assert sorted(map(tuple, got.collect())) == [(2, "one", "b", 2), (3, "two", None, 3)]


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], SCHEMA)).count() == 0
