"""The curated table and what is computed from it, against SQL and plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from contrail.operators.history import as_of, with_validity
from contrail.schema import flight_log_schema


def _log(spark, rows):
    """Made-up flight records; columns that a row leaves out are null."""
    schema = flight_log_schema()
    return spark.createDataFrame([[r.get(c) for c in schema.fieldNames()] for r in rows], schema)


def test_one_version_at_any_moment(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/flight_log.parquet")
    history = with_validity(log.union(log).repartition(5), "flight_id", "ingested_at").persist()
    assert history.count() == log.distinct().count()
    times = defaultdict(list)
    for r in log.select("flight_id", "ingested_at").distinct().collect():
        times[r[0]].append(r[1])
    every = sorted(t for ts in times.values() for t in ts)
    for at in random.Random(5).sample(every, 4) + [every[-1] + dt.timedelta(1)]:
        valid = {(r[0], r[1]) for r in as_of(history, "ingested_at", F.lit(at)).select("flight_id", "ingested_at").collect()}
        assert valid == {(f, max(t for t in ts if t <= at)) for f, ts in times.items() if min(ts) <= at}


def _same_paths(found, direct):
    cities = sorted({c for pair in direct for c in pair})
    minutes, hops = dict(direct), {k: 1 for k in direct}
    for via in cities:
        for a in cities:
            for b in cities:
                for best in (minutes, hops):
                    if a != b and (a, via) in best and (via, b) in best:
                        best[a, b] = min(best.get((a, b), float("inf")), best[a, via] + best[via, b])
    got = {(r.from_city, r.to_city): r for r in found.collect()}
    assert set(got) == set(minutes)
    for k, r in got.items():
        assert r.flights_needed == hops[k] and abs(r.minutes - minutes[k]) < 1e-6 and (r.direct_minutes is None) == (k not in direct)
