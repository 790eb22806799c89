"""Exact order statistics and quantiles that never gather a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory, which does not survive a table of billions of rows. Here an
order statistic is found by narrowing a value bracket instead:

1. one aggregate gives each column's count, minimum and maximum, plus sketch
   values (``percentile_approx``, rank error at most n/1000) just below and
   above each wanted probability, which bracket the exact rank;
2. each further pass counts the values below each bracket with plain
   aggregates, and groups only the rows inside a bracket (per value when it
   holds few enough values, else per equal-width bucket), partially
   aggregated map-side, so a hot value costs nothing extra;
3. a bucket holding the wanted rank becomes the next bracket, until the rank
   falls on a single value.

Up to a few million values per column this takes two scans; a larger
table adds a pass per factor of about a thousand. Each pass returns at most
``targets x buckets`` (or ``targets x collect_limit``) small rows to the
Spark driver. All wanted ranks of all columns advance together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
COLLECT_LIMIT = 20_000
MAX_PASSES = 200
SKETCH_ACCURACY = 1_000
SKETCH_MARGIN = 2.0 / SKETCH_ACCURACY


@dataclass
class ColumnSummary:
    """Count of non-null values, minimum, maximum and sketch points (prob, value) of one column."""

    n: int
    min: float | None
    max: float | None
    sketch: list[tuple[float, float]] = field(default_factory=list)


@dataclass
class _Probe:
    column: str
    lo: float
    hi: float
    below: int | None  # values below ``lo``; None: counted in the next pass
    by_value: bool
    ranks: list = field(default_factory=list)  # (key, rank)


def _sketch_probs(hints: list[float]) -> list[float]:
    probs = set()
    for p in hints:
        probs.add(max(0.0, p - SKETCH_MARGIN))
        probs.add(min(1.0, p + SKETCH_MARGIN))
    return sorted(probs)


def summarize(df: DataFrame, values: dict[str, Column], hints: dict[str, list[float]] | list[float] | None = None) -> dict[str, ColumnSummary]:
    """Count, min and max of each named expression, in one aggregate.

    ``hints`` (probabilities near the ranks that will be asked for) add
    ``percentile_approx`` points just below and above each, whose rank error
    (at most n / 1000) then brackets the exact order statistic tightly.
    """
    per_col = hints if isinstance(hints, dict) else {name: (hints or []) for name in values}
    aggs = []
    probs = {}
    for i, (name, expr) in enumerate(values.items()):
        v = expr.cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        probs[name] = _sketch_probs(per_col.get(name, []))
        if probs[name]:
            aggs.append(F.percentile_approx(v, probs[name], SKETCH_ACCURACY).alias(f"g{i}"))
    row = df.agg(*aggs).first()
    out = {}
    for i, name in enumerate(values):
        pts = []
        if probs[name] and row[f"g{i}"] is not None:
            pts = list(zip(probs[name], row[f"g{i}"]))
        out[name] = ColumnSummary(int(row[f"n{i}"]), row[f"lo{i}"], row[f"hi{i}"], pts)
    return out


def _initial_bracket(s: ColumnSummary, rank: int, collect_limit: int) -> tuple[float, float, bool]:
    """A value bracket certain to hold ranks ``rank`` and ``rank + 1``, and whether to count it per value.

    A sketch value at probability q has a rank within q n +- n / 1000, so a
    point whose whole rank range lies below ``rank`` bounds it from below,
    and one whose range lies above ``rank + 1`` bounds it from above.
    """
    n = s.n
    err = n / SKETCH_ACCURACY
    lo, hi = s.min, s.max
    lo_rank, hi_rank = 0, n
    for q, v in s.sketch:
        if q * n + err < rank and v >= lo:
            lo, lo_rank = v, q * n - err
        if q * n - err > rank + 1 and v <= hi and q * n + err <= hi_rank:
            hi, hi_rank = v, q * n + err
    expected = hi_rank - lo_rank
    return lo, hi, expected <= collect_limit


def order_statistics(
    df: DataFrame,
    values: dict[str, Column],
    requests: list[tuple[object, str, int]],
    summaries: dict[str, ColumnSummary] | None = None,
    buckets: int = BUCKETS,
    collect_limit: int = COLLECT_LIMIT,
    below_out: dict | None = None,
) -> dict[object, float]:
    """Exact order statistics.

    ``values`` names the expressions (nulls are ignored); each request
    ``(key, name, rank)`` asks for the value of 0-based ``rank`` among the
    non-null values of ``values[name]`` in ascending order. Returns
    ``{key: value}``. Pass ``summaries`` from ``summarize`` with hints near
    the wanted ranks to start from tight brackets. When ``below_out`` is
    given, it receives for each key the number of values strictly below the
    answer, where the search established it.
    """
    if summaries is None:
        summaries = summarize(df, values)
    result: dict[object, float] = {}
    probes: dict[tuple, _Probe] = {}
    for key, name, rank in requests:
        s = summaries[name]
        if not 0 <= rank < s.n:
            raise ValueError(f"rank {rank} outside 0..{s.n - 1} for {name}")
        if s.min == s.max:
            result[key] = float(s.min)
            if below_out is not None:
                below_out[key] = 0
            continue
        lo, hi, by_value = _initial_bracket(s, rank, collect_limit)
        if lo == hi:
            result[key] = float(lo)
            continue
        pk = (name, lo, hi, by_value)
        probes.setdefault(pk, _Probe(name, lo, hi, None, by_value)).ranks.append((key, rank))

    cols = {name: expr.cast("double") for name, expr in values.items()}
    for _ in range(MAX_PASSES):
        if not probes:
            return result
        plist = list(probes.values())
        counts = [F.count_if(cols[p.column] < F.lit(p.lo)).alias(f"b{i}") for i, p in enumerate(plist) if p.below is None]
        below = df.agg(*counts).first() if counts else None
        entries = []
        for i, p in enumerate(plist):
            v = cols[p.column]
            if p.by_value:
                k = v
            else:
                scaled = F.floor((v - F.lit(p.lo)) / F.lit(p.hi - p.lo) * F.lit(float(buckets)))
                k = F.least(scaled, F.lit(buckets - 1)).cast("double")
            inside = (v >= F.lit(p.lo)) & (v <= F.lit(p.hi))
            entries.append(F.struct(F.lit(i).alias("t"), F.when(inside, k).alias("k"), v.alias("v")))
        counted = (
            df.select(F.inline(F.filter(F.array(*entries), lambda e: e["k"].isNotNull())))
            .groupBy("t", "k")
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .collect()
        )
        groups: dict[int, list] = {}
        for r in counted:
            groups.setdefault(r["t"], []).append(r)
        next_probes: dict[tuple, _Probe] = {}
        for i, p in enumerate(plist):
            base = p.below if p.below is not None else int(below[f"b{i}"])
            rows = sorted(groups.get(i, []), key=lambda r: r["k"])
            for key, rank in p.ranks:
                want = rank - base
                seen = 0
                hit = None
                for r in rows:
                    if seen + r["c"] > want:
                        hit = r
                        break
                    seen += r["c"]
                if hit is None or want < 0:
                    # The sketch bracket missed (it should not); retry from the full range.
                    s = summaries[p.column]
                    pk = (p.column, s.min, s.max, 0, s.n <= collect_limit)
                    next_probes.setdefault(pk, _Probe(p.column, s.min, s.max, 0, s.n <= collect_limit)).ranks.append((key, rank))
                    continue
                if p.by_value or hit["lo"] == hit["hi"]:
                    result[key] = float(hit["lo"])
                    if below_out is not None:
                        below_out[key] = base + seen
                    continue
                by_value = hit["c"] <= collect_limit
                pk = (p.column, hit["lo"], hit["hi"], base + seen, by_value)
                nxt = next_probes.setdefault(pk, _Probe(p.column, hit["lo"], hit["hi"], base + seen, by_value))
                nxt.ranks.append((key, rank))
        probes = next_probes
    raise RuntimeError("order statistics did not converge")


def interpolation_ranks(n: int, prob: float) -> tuple[int, int, float]:
    """Ranks and weight of the linear-interpolation quantile at 0-based position prob * (n - 1)."""
    pos = prob * (n - 1)
    lo = int(math.floor(pos))
    frac = pos - lo
    hi = min(lo + 1, n - 1)
    return lo, hi, frac


def exact_quantiles(
    df: DataFrame,
    values: dict[str, Column],
    probs: dict[str, list[float]] | list[float],
    summaries: dict[str, ColumnSummary] | None = None,
) -> dict[tuple[str, float], float | None]:
    """Linear-interpolation quantiles (type 7) of each named expression.

    ``probs`` is one list for every column or a per-column mapping. Returns
    ``{(name, prob): value}``; a column without values gives None.
    """
    per_col = probs if isinstance(probs, dict) else {name: probs for name in values}
    if summaries is None:
        summaries = summarize(df, values, per_col)
    requests = []
    plan = {}
    for name, plist in per_col.items():
        n = summaries[name].n
        for p in plist:
            if n == 0:
                plan[(name, p)] = None
                continue
            lo, hi, frac = interpolation_ranks(n, p)
            plan[(name, p)] = (lo, hi, frac)
            requests.append(((name, lo), name, lo))
            if frac > 0:
                requests.append(((name, hi), name, hi))
    uniq = list({r[0]: r for r in requests}.values())
    stats = order_statistics(df, values, uniq, summaries)
    out = {}
    for (name, p), spec in plan.items():
        if spec is None:
            out[(name, p)] = None
            continue
        lo, hi, frac = spec
        a = stats[(name, lo)]
        if frac == 0:
            out[(name, p)] = a
        else:
            b = stats[(name, hi)]
            out[(name, p)] = a + (b - a) * frac
    return out


def median_filled_quantiles(
    df: DataFrame, values: dict[str, Column], filled: list[str], probs: list[float]
) -> tuple[dict[str, float | None], dict[tuple[str, float], float | None]]:
    """The median of every column, and quantiles of the ``filled`` ones as they are once their nulls hold the median.

    Filling puts copies of the median in the middle of the sorted column, so
    a rank after filling is a rank before it, moved by the number of copies,
    or the median itself. One search finds all ranks.
    """
    row = df.agg(F.count("*"), *[F.count(c) for c in values.values()]).first()
    total, sizes = row[0], dict(zip(values, row[1:]))
    middle = {c: interpolation_ranks(n, 0.5) for c, n in sizes.items() if n}
    wanted: dict[str, set[int]] = {c: {lo, hi} for c, (lo, hi, _) in middle.items()}

    def before(c: str, rank: int) -> int | None:
        """The rank without the copies; None where they lie."""
        start, copies = (sizes[c] + 1) // 2, total - sizes[c]
        return rank if rank < start else rank - copies if rank >= start + copies else None

    for c in set(filled) & set(middle):
        for p in probs:
            wanted[c] |= {r for r in map(lambda r: before(c, r), interpolation_ranks(total, p)[:2]) if r is not None}
    some = {c: values[c] for c in wanted}
    hints = {c: sorted({r / max(1, sizes[c] - 1) for r in ranks}) for c, ranks in wanted.items()}
    requests = [((c, r), c, r) for c, ranks in wanted.items() for r in ranks]
    found = order_statistics(df, some, requests, summarize(df, some, hints)) if requests else {}

    between = lambda a, b, part: a if part == 0 else a + (b - a) * part
    medians = {c: between(found[c, middle[c][0]], found[c, middle[c][1]], middle[c][2]) if c in middle else None for c in values}
    out = {}
    for c in filled:
        at = lambda r: medians[c] if before(c, r) is None else found[c, before(c, r)]
        for p in probs:
            lo, hi, part = interpolation_ranks(total, p)
            out[c, p] = between(at(lo), at(hi), part) if c in middle else None
    return medians, out


def approx_quantiles(
    df: DataFrame, values: dict[str, Column], probs: list[float], rel_error: float = 0.001
) -> dict[tuple[str, float], float | None]:
    """Quantiles from Spark's mergeable sketch (``percentile_approx``), one pass.

    Each answer is a value of the column whose rank is within
    ``rel_error * n`` of the exact rank (the sketch runs at twice that
    accuracy). Use it where the exact passes are too costly.
    """
    accuracy = int(math.ceil(2.0 / rel_error))
    aggs = [
        F.percentile_approx(expr.cast("double"), probs, accuracy).alias(f"q{i}")
        for i, expr in enumerate(values.values())
    ]
    row = df.agg(*aggs).first()
    out = {}
    for i, name in enumerate(values):
        qs = row[f"q{i}"]
        for j, p in enumerate(probs):
            out[(name, p)] = None if qs is None else float(qs[j])
    return out
