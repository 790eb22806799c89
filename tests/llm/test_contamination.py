"""Benchmark text in documents, against a plain search of every window."""

import hashlib
import re

import numpy as np

from contrail.llm.contamination import contaminated_documents, find_contamination
from contrail.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group(0).lower(), text or ""))


def plain_search(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12)) if w and item is not None else ():
            windows.setdefault(tuple(w[i : i + 13]), set()).add(item)
    sizes = sorted({len(w) for w in windows})
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (who := windows.get(tuple(w[i : i + n]))):
                    hit |= set(range(i, i + n))
                    found |= who
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def test_index_finds_every_place():
    rng = np.random.default_rng(5)
    sequence = np.concatenate([np.append(rng.integers(1, 6, n), 0) for n in (1, 40, 300, 300, 7)])
    sequence[42:342] = sequence[343:643]  # a copied run
    index = FMIndex(sequence, 5)
    phrases = np.array([[0] * (4 - n) + rng.integers(1, 6, n).tolist() for n in (1, 2, 3, 4) for _ in range(40)])
    lengths = (phrases > 0).sum(1)
    live, lo, hi = index.search(phrases, lengths)
    got = {int(p): sorted(index.locate(np.arange(a, b)).tolist()) for p, a, b in zip(live, lo, hi)}
    for i, (p, n) in enumerate(zip(phrases, lengths)):
        want = [at for at in range(len(sequence) - n + 1) if (sequence[at : at + n] == p[4 - n :]).all()]
        assert got.get(i, []) == want


def test_tables(spark, odd_dir, mid_dir):
    for folder in (odd_dir, mid_dir):
        docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
        want = plain_search(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
        assert sorted((tuple(r)[:6] for r in contaminated_documents(spark, folder).collect()), key=str) == want
        assert any(r[5] for r in want)


def test_odd_rows_and_blocks(spark):
    long = " ".join(f"w{i % 50}" for i in range(60))
    items = [(1, long), (1, long), (2, "Short Item, é!"), (3, None), (4, " .. "), (None, "null id"), (5, "one"), (6, long[4:])]
    texts = [None, "", "one", "ONE short item é. and more " + "x " * 200, long, long.upper() + " tail", "w3 w4", "short item", "one " * 20_000, "null id"]
    docs = spark.createDataFrame([(i, t, "kept", [1]) for i, t in enumerate(texts)] * 2, "doc_id long, text string, Items string, other array<int>")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain_search([r[:2] for r in docs.collect()], items)
    for size in (1 << 20, 100):
        found = find_contamination(docs, benchmark, block_bytes=size)
        rows = found.collect()
        got = [(r["doc_id"], r["n_words"], r["n_hit"], len(r["items"]), hashlib.sha256(",".join(sorted(map(str, r["items"]))).encode()).hexdigest(), r["contaminated"]) for r in rows]
        assert sorted(got, key=str) == want
        spans = {r["doc_id"]: [r["text"][s["start"] : s["stop"]] for s in r["hits"]] for r in rows if r["text"]}
        assert spans[3] == ["ONE short item é"] or spans[3] == ["ONE", "short item é"]
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).where("contaminated or n_hit > 0").count() == 0
