"""Similar texts, against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from contrail.llm.components import components, spanning_links
from contrail.llm.jaccard import Bands, join_similar, keep_one_of_each, linked_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_pairs(docs, width, percent):
    sets = []
    for _, text in docs:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m.group(0).lower(), text or ""))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(docs)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    order = sorted(range(len(docs)), key=lambda i: len(sets[i]))
    for k, i in enumerate(order):
        for j in order[k + 1 :]:
            if 100 * len(sets[i]) < percent * len(sets[j]):
                break
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                root[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            least[top(i)] = min(doc, least.get(top(i), doc))
    return sorted(((doc, len(sets[i]), least.get(top(i))) for i, (doc, _) in enumerate(docs)), key=str)


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(200)] + [(300, i) for i in range(301, 360)] + [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)]
    want = dict(spanning_links(*zip(*links)))
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: want.get(n, n) for n in {x for link in links for x in link if link[0] != link[1]}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in linked_documents(spark, odd_dir).collect()), key=str) == all_pairs(docs, 3, 90)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_edits_around_the_limit(spark, width, percent):
    """Made-up texts of all lengths with more and more words replaced, in chains and in stars."""
    rng = random.Random(width)
    word = lambda: f"w{rng.randrange(5000)}"
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two", "é É", "one two three"]
    for n in (4, 7, 12, 19, 30, 60, 150, 400):
        for _ in range(4):
            base = [word() for _ in range(n)]
            for _ in range(6):
                texts.append(" ".join(base))
                changed = list(base)
                for _ in range(max(1, round(n * rng.random() * 0.08))):
                    changed[rng.randrange(n)] = word()
                base = changed if rng.random() < 0.5 else base
                texts.append(" ".join(changed))
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[20]), (3, texts[30]), (5, texts[30])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "k", [0]) for r in rows], "doc_id long, text string, digest string, keys array<int>")
    assert sorted((tuple(r) for r in join_similar(docs, width, percent).collect()), key=str) == all_pairs(rows, width, percent)
    assert join_similar(docs.limit(0), width, percent).count() == 0


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(80))
    rows = [(4, long), (2, long.upper()), (2, long.upper()), (9, long + " x"), (5, "other text"), (5, "unrelated words here"), (None, "null id"), (None, "null id"), (1, None), (3, ""), (8, "other text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, group string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    want = [(2, long.upper()), (5, "other text"), (5, "unrelated words here"), (None, "null id"), (1, None), (3, "")]
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_sets_at_the_limit_share_a_key(percent):
    """Made-up sets of all sizes, as different as the limit allows; large ones send no more keys than others."""
    rng, bands = np.random.default_rng(percent), Bands(percent)
    for size in [*range(1, 60), *np.geomspace(60, 40000, 300).astype(int)]:
        common = -(-percent * size // 100)
        union = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        extra = int(rng.integers(0, size - common + 1))
        a, b = union[: common + extra], np.concatenate([union[:common], union[common + extra :]])
        keys = bands.keys(a), bands.keys(b)
        assert np.intersect1d(*keys).size
        if size > 2000:
            assert max(map(len, keys)) <= 2 * bands.sent < 500
