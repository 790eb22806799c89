"""Preparation of flight tables: the dashboard's ``clean`` table and the batch ``prep`` table.

Fitting and applying are separate steps. Fitting runs a few aggregate
passes and returns small statistics (medians, fences, means, code
dictionaries); applying is one projection over the rows, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import scalars as S
from contrail.operators.quantiles import approx_quantiles, exact_quantiles, median_filled_quantiles
from contrail.schema import CATEGORY_COLUMNS, CLIPPED_MEASURES, MEASURES
from contrail.session import broadcast_if_small, for_passes

# Dictionaries up to this size are applied as a literal map expression (no join).
LITERAL_MAP_MAX = 256
# Text that a missing category value is coded as.
MISSING_CATEGORY = "nan"


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


# ---------------------------------------------------------------- imputation


def fit_medians(df: DataFrame, cols: list[str], exact: bool = True, rel_error: float = 0.001) -> dict[str, float | None]:
    """Median of each column's non-null values (None for an all-null column)."""
    values = {c: F.col(c) for c in cols}
    if exact:
        q = exact_quantiles(df, values, [0.5])
    else:
        q = approx_quantiles(df, values, [0.5], rel_error)
    return {c: q[(c, 0.5)] for c in cols}


def apply_fill(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace nulls with the given value, keeping each column's type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = {}
    for c, v in fills.items():
        if v is None:
            continue
        exprs[c] = F.coalesce(F.col(c), F.lit(v).cast(types[c]))
    return df.withColumns(exprs) if exprs else df


# ---------------------------------------------------------------- clipping


@dataclass
class Fence:
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None


def fit_fences(df: DataFrame, cols: list[str], k: float = 1.5, exact: bool = True, rel_error: float = 0.001) -> dict[str, Fence]:
    """IQR fences [Q1 - k IQR, Q3 + k IQR] from linear-interpolation quartiles."""
    values = {c: F.col(c) for c in cols}
    if exact:
        q = exact_quantiles(df, values, [0.25, 0.75])
    else:
        q = approx_quantiles(df, values, [0.25, 0.75], rel_error)
    return fences_of(q, cols, k)


def fences_of(q: dict[tuple[str, float], float | None], cols: list[str], k: float = 1.5) -> dict[str, Fence]:
    """Fences from the quartiles ``q``."""
    out = {}
    for c in cols:
        q1, q3 = q[(c, 0.25)], q[(c, 0.75)]
        if q1 is None:
            out[c] = Fence(None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = Fence(q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def clip_expr(c: Column, lower: float | None, upper: float | None) -> Column:
    """Clamp to [lower, upper]; a null stays null (unlike bare greatest/least)."""
    if lower is None:
        return c
    return F.when(c < F.lit(lower), F.lit(lower)).when(c > F.lit(upper), F.lit(upper)).otherwise(c)


def apply_clip(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Clamp each column to its fences; every row is kept."""
    return df.withColumns({c: clip_expr(F.col(c), f.lower, f.upper) for c, f in fences.items()})


# ---------------------------------------------------------------- scaling


@dataclass
class Scale:
    mean: float | None
    std_pop: float | None


def fit_scaler(df: DataFrame, cols: list[str]) -> dict[str, Scale]:
    """Mean and population standard deviation of each column, one aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: Scale(row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def standardize_expr(c: Column, s: Scale) -> Column:
    """(x - mean) / population sd; 0 when the deviation is 0; null stays null."""
    if s.mean is None:
        return F.lit(None).cast("double")
    if not s.std_pop:
        return F.when(c.isNotNull(), F.lit(0.0))
    return (c.cast("double") - F.lit(s.mean)) / F.lit(s.std_pop)


def apply_scaler(df: DataFrame, stats: dict[str, Scale], suffix: str = "_scaled") -> DataFrame:
    """Add ``<c><suffix>`` standardised columns."""
    return df.withColumns({c + suffix: standardize_expr(F.col(c), s) for c, s in stats.items()})


def unstandardize_expr(z: Column, s: Scale) -> Column:
    """Map a standardised value back to original units: z * sd + mean."""
    return z * F.lit(s.std_pop or 0.0) + F.lit(s.mean)


# ---------------------------------------------------------------- label codes


@dataclass
class LabelCodes:
    """Code dictionaries of text columns: small ones as Python maps, large ones as tables."""

    small: dict[str, dict[str, int]] = field(default_factory=dict)
    large: dict[str, DataFrame] = field(default_factory=dict)

    def to_frame(self, spark) -> DataFrame:
        """One row per (column_name, value, code)."""
        rows = [(c, v, code) for c, m in self.small.items() for v, code in m.items()]
        schema = "column_name string, value string, code int"
        out = spark.createDataFrame(rows, schema)
        for c, d in self.large.items():
            out = out.unionByName(d.select(F.lit(c).alias("column_name"), "value", "code"))
        return out


def _code_key(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(MISSING_CATEGORY))


def _rank_distinct(values: DataFrame, partitions: int) -> DataFrame:
    """Code = 0-based rank of ``value`` within ``column_name`` in code-point order, distributed.

    Range-partition the distinct values, rank inside each partition, and add
    the counts of all earlier partitions (a tiny broadcast table of offsets).
    """
    ranged = values.repartitionByRange(partitions, "column_name", "value").withColumn(
        "_part", F.spark_partition_id()
    )
    ranged = ranged.persist()
    counts = ranged.groupBy("column_name", "_part").count()
    offsets = counts.withColumn(
        "_offset", F.sum("count").over(Window.partitionBy("column_name").orderBy("_part")) - F.col("count")
    ).drop("count")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("column_name", "_part").orderBy("value")) - 1
    )
    return local.join(F.broadcast(offsets), ["column_name", "_part"]).select(
        "column_name", "value", (F.col("_offset") + F.col("_local")).cast("int").alias("code")
    )


def fit_label_codes(df: DataFrame, cols: list[str]) -> LabelCodes:
    """Code dictionaries: each distinct value's 0-based rank in code-point order, null as 'nan'.

    Distinct values are found with one shuffle (partially aggregated map-side).
    Columns with few values are brought to the Spark driver as small maps; a
    column with many distinct values is ranked on the executors instead.
    """
    distinct = (
        df.select(
            F.inline(
                F.array(*[F.struct(F.lit(c).alias("column_name"), _code_key(c).alias("value")) for c in cols])
            )
        )
        .distinct()
        .persist()
    )
    sizes = {r["column_name"]: r["count"] for r in distinct.groupBy("column_name").count().collect()}
    small_cols = [c for c in cols if sizes.get(c, 0) <= LITERAL_MAP_MAX]
    codes = LabelCodes()
    if small_cols:
        rows = distinct.where(F.col("column_name").isin(small_cols)).collect()
        by_col: dict[str, list[str]] = {c: [] for c in small_cols}
        for r in rows:
            by_col[r["column_name"]].append(r["value"])
        for c, vals in by_col.items():
            codes.small[c] = {v: i for i, v in enumerate(sorted(vals))}
    large_cols = [c for c in cols if c not in small_cols]
    if not large_cols:
        distinct.unpersist()
    if large_cols:
        n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        ranked = _rank_distinct(distinct.where(F.col("column_name").isin(large_cols)), n_parts).persist()
        for c in large_cols:
            codes.large[c] = ranked.where(F.col("column_name") == c).select("value", "code")
    return codes


def apply_label_codes(df: DataFrame, codes: LabelCodes, suffix: str = "_enc") -> DataFrame:
    """Add ``<c><suffix>`` integer codes for every dictionary column."""
    exprs = {}
    for c, mapping in codes.small.items():
        if mapping:
            m = F.create_map(*[x for v, code in mapping.items() for x in (F.lit(v), F.lit(code))])
            exprs[c + suffix] = F.element_at(m, _code_key(c)).cast("int")
        else:
            exprs[c + suffix] = F.lit(None).cast("int")
    out = df.withColumns(exprs) if exprs else df
    for c, table in codes.large.items():
        side = table.select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(c + suffix))
        out = out.join(broadcast_if_small(side), _code_key(c) == F.col(f"_v_{c}"), "left").drop(f"_v_{c}")
    return out


def dummy_encode(df: DataFrame, cols: list[str], codes: LabelCodes | None = None, prefix_sep: str = "_") -> tuple[DataFrame, list[str]]:
    """Reference coding: one 0/1 column per level except the first sorted level.

    Levels come from the code dictionary of each column, or from the column
    where its dictionary is too large to hold at once; a null value gets 0 in every dummy. Returns the frame and the new column names.
    """
    if codes is None:
        codes = fit_label_codes(df.select(*cols).na.drop(), cols)
    exprs = {}
    names = []
    taken = {n.lower() for n in df.columns}
    for c in cols:
        levels = sorted(codes.small[c] if c in codes.small else [r[0] for r in df.select(c).na.drop().distinct().collect()])
        levels = [lv for lv in levels if lv != MISSING_CATEGORY]
        for i, lv in enumerate(levels[1:], start=1):
            name = f"{c}{prefix_sep}{lv}"
            if name.lower() in taken:
                # Column names compare without case; a level differing only in case gets its code appended.
                name = f"{name} ({i})"
            taken.add(name.lower())
            exprs[name] = F.when(F.col(c) == F.lit(lv), 1).otherwise(0).cast("int")
            names.append(name)
    return df.withColumns(exprs), names


# ---------------------------------------------------------------- dashboard table


@dataclass
class CleanFit:
    """Everything dashboard preparation fits: medians, fences, scaler statistics, codes."""

    medians: dict[str, float | None]
    fences: dict[str, Fence]
    scales: dict[str, Scale]
    codes: LabelCodes


def as_measured(raw: DataFrame) -> DataFrame:
    """``raw`` with every measure as a double, so that a fractional median fits."""
    return raw.withColumns({c: F.col(c).cast("double") for c in MEASURES if c in raw.columns})


def fit_clean(raw: DataFrame, exact: bool = True, rel_error: float = 0.001, columns: list[str] | None = None) -> CleanFit:
    """Fit dashboard preparation on ``raw`` (flight_date already parsed), for all columns or those of the result that are named.

    Medians, quartiles of the imputed clip columns, then mean and population
    deviation of the imputed, clipped measures. Plus the code dictionaries.
    Nothing is read for columns that are not asked for.
    """
    wanted = lambda c, suffix: columns is None or c + suffix in columns
    scaled = [c for c in MEASURES if wanted(c, "_scaled")]
    measures = [c for c in MEASURES if wanted(c, "") or c in scaled]
    categories = [c for c in CATEGORY_COLUMNS if wanted(c, "_enc")]
    clipped = [c for c in CLIPPED_MEASURES if c in measures]
    if not measures and not categories:
        return CleanFit({}, {}, {}, LabelCodes())
    base = for_passes(as_measured(raw.select(*measures, *categories)))
    if exact:
        medians, quartiles = median_filled_quantiles(base, {c: F.col(c) for c in measures}, clipped, [0.25, 0.75])
        fences = fences_of(quartiles, clipped)
    else:
        medians = fit_medians(base, measures, exact, rel_error)
        fences = fit_fences(apply_fill(base, medians), clipped, 1.5, exact, rel_error)
    scales = fit_scaler(apply_clip(apply_fill(base, medians), fences), scaled) if scaled else {}
    codes = fit_label_codes(base, categories) if categories else LabelCodes()
    base.unpersist()
    return CleanFit(medians, fences, scales, codes)


def apply_clean(raw: DataFrame, fit: CleanFit, columns: list[str] | None = None) -> DataFrame:
    """Apply a fitted dashboard preparation: one projection, no shuffle. ``columns`` are those to return (default: all)."""
    out = apply_fill(as_measured(raw), fit.medians)
    out = apply_clip(out, fit.fences)
    out = apply_label_codes(out, fit.codes)
    out = apply_scaler(out, fit.scales)
    out = out.withColumns(
        {
            "is_delayed": S.flag(F.col("on_time_status"), "Delayed"),
            "route": S.route_label(F.col("departure_city"), F.col("arrival_city")),
        }
    )
    enc = [c + "_enc" for c in CATEGORY_COLUMNS]
    scaled = [c + "_scaled" for c in MEASURES]
    return out.select(*(columns or [*raw.columns, *enc, *scaled, "is_delayed", "route"]))


def clean_flights(raw: DataFrame, exact: bool = True, rel_error: float = 0.001) -> tuple[DataFrame, CleanFit]:
    """Dashboard preparation of ``raw``: impute, clip, encode, scale and flag."""
    fit = fit_clean(raw, exact, rel_error)
    return apply_clean(raw, fit), fit


def clean_fit_frame(spark, fit: CleanFit) -> DataFrame:
    """The fitted statistics as a table, one row per measure."""
    rows = []
    for c in MEASURES:
        f = fit.fences.get(c)
        s = fit.scales[c]
        rows.append(
            (
                c,
                fit.medians.get(c),
                f.q1 if f else None,
                f.q3 if f else None,
                f.lower if f else None,
                f.upper if f else None,
                s.mean,
                s.std_pop,
            )
        )
    schema = (
        "variable string, median double, q1 double, q3 double, lower_fence double, "
        "upper_fence double, mean double, std_pop double"
    )
    as_double = [(r[0], *[None if v is None else float(v) for v in r[1:]]) for r in rows]
    return spark.createDataFrame(as_double, schema)


# ---------------------------------------------------------------- batch table


def prep_flights(raw: DataFrame) -> DataFrame:
    """Batch preparation: keep flights with passengers > 0 and derive report columns.

    A filter and one projection, fused into a single code-generated stage.
    """
    c = F.col
    return raw.where(c("passengers") > 0).withColumns(
        {
            "route": S.join_nonblank(" -> ", c("departure_city"), c("arrival_city")),
            "delay_log": S.log_plus_one(c("delay_minutes")),
            "load_ratio": S.guarded_ratio(c("passengers"), c("seat_capacity")),
            "composite_ops_index": S.composite_index(
                c("delay_minutes"), c("revenue_usd"), c("fuel_consumption_liters")
            ),
            "is_delayed": S.flag(F.rtrim(c("on_time_status")), "Delayed"),
            "delay_category_label": S.map_labels(
                c("delay_category"), S.DELAY_CATEGORY_LABELS, S.DELAY_CATEGORY_OTHER
            ),
            "revenue_band": S.bin_ranges(c("revenue_usd"), S.REVENUE_BAND_EDGES, S.REVENUE_BAND_LABELS),
            "on_time_status_label": S.map_labels(c("on_time_status"), S.STATUS_LABELS, S.STATUS_OTHER),
        }
    )
