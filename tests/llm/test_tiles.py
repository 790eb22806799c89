"""Pairs of a group's tiles."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from contrail.llm.tiles import tile_pairs


def test_every_pair_meets_once_in_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr("contrail.llm.tiles.TILE_ROWS", 10)
    members = spark.range(300).selectExpr("if(id < 250, 'large', 'small') key", "id")
    met = Counter()
    for row in tile_pairs(members, "key").collect():
        mine, theirs = ([m.id for m in side or []] for side in row)
        assert max(len(mine), len(theirs)) <= 30
        met.update(tuple(sorted(p)) for p in (combinations(mine, 2) if row.theirs is None else ((a, b) for a in mine for b in theirs)))
    assert met == Counter([*combinations(range(250), 2), *combinations(range(250, 300), 2)])
