"""Dashboard queries over the ``clean`` table (imputed, clipped, encoded, scaled).

Text keys here are exact (case, blanks and Unicode as stored), null keys
form no group. The fitted preparation of a data folder is kept per session,
so the many small reports of one dashboard run share one fit and one
persisted table instead of refitting for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import scalars as S
from contrail.operators.aggregate import group_stats, share_of_total
from contrail.operators.prepare import CleanFit, apply_clean, clean_fit_frame, fit_clean
from contrail.schema import CLIPPED_MEASURES, MEASURES
from contrail.session import for_passes
from contrail.sources.tables import raw_flights, table_version

_CACHE: dict[tuple, tuple[CleanFit, DataFrame]] = {}


def clean_table(
    spark: SparkSession, data_dir: str, exact: bool = True, rel_error: float = 0.001, columns: list[str] | None = None
) -> tuple[DataFrame, CleanFit]:
    """The dashboard table of ``data_dir``, or some of its columns, and its fitted statistics.

    Fails early when the flight log is absent. The fit and the persisted
    table are reused for the same folder and file version within a session,
    also by queries that need fewer columns.
    """
    base = (id(spark), data_dir, table_version(spark, data_dir, "flight_log"), exact, rel_error)
    for key, hit in _CACHE.items():
        if key[:-1] == base and (key[-1] is None or columns is not None and set(columns) <= key[-1]):
            return hit[1], hit[0]
    raw = raw_flights(spark, data_dir)
    fit = fit_clean(raw, exact, rel_error, columns)
    table = for_passes(apply_clean(raw, fit, columns))
    _CACHE[base + (None if columns is None else frozenset(columns),)] = (fit, table)
    return table, fit


def clean(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The dashboard table, or some of its columns."""
    return clean_table(spark, data_dir, columns=list(columns) or None)[0]


# DuckDB statement of the dashboard table (for the reference statements below).
def _clean_cte() -> str:
    meds = ", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS m_{c}" for c in MEASURES)
    fill = []
    for c in MEASURES:
        fill.append(f"coalesce(CAST({c} AS DOUBLE), (SELECT m_{c} FROM med)) AS {c}")
    others = [
        "flight_id", "departure_city", "arrival_city", "route_type", "aircraft_type", "delay_category",
        "on_time_status", "weather_condition", "day_of_week", "month", "batch_id", "ingested_at",
        "CASE WHEN regexp_matches(flight_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN TRY_CAST(flight_date AS DATE) END AS flight_date",
    ]
    quart = ", ".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in CLIPPED_MEASURES
    )
    clip = []
    for c in MEASURES:
        if c in CLIPPED_MEASURES:
            lo = f"(SELECT q1_{c} - 1.5 * (q3_{c} - q1_{c}) FROM q)"
            hi = f"(SELECT q3_{c} + 1.5 * (q3_{c} - q1_{c}) FROM q)"
            clip.append(f"CASE WHEN {c} < {lo} THEN {lo} WHEN {c} > {hi} THEN {hi} ELSE {c} END AS {c}")
        else:
            clip.append(c)
    return (
        f"med AS (SELECT {meds} FROM flight_log),\n"
        f"imp AS (SELECT {', '.join(others + fill)} FROM flight_log),\n"
        f"q AS (SELECT {quart} FROM imp),\n"
        f"clean AS (SELECT * EXCLUDE ({', '.join(MEASURES)}), {', '.join(clip)},\n"
        f"  CASE WHEN on_time_status = 'Delayed' THEN 1 ELSE 0 END AS is_delayed,\n"
        f"  departure_city || ' -> ' || arrival_city AS route FROM imp)\n"
    )


CLEAN_CTE = _clean_cte()


def _clean_flights_sql() -> str:
    from contrail.schema import CATEGORY_COLUMNS, FLIGHT_COLUMNS

    dict_parts = " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS column_name, coalesce({c}, 'nan') AS value FROM flight_log" for c in CATEGORY_COLUMNS
    )
    ranked = (
        "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE \"binary\") - 1 "
        f"AS INTEGER) AS code FROM ({dict_parts})"
    )
    enc = [
        f"(SELECT code FROM codes d WHERE d.column_name = '{c}' AND d.value = coalesce(clean.{c}, 'nan')) AS {c}_enc"
        for c in CATEGORY_COLUMNS
    ]
    scaled = [
        f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}_scaled"
        for c in MEASURES
    ]
    return (
        f"WITH {CLEAN_CTE}, codes AS ({ranked}) SELECT {', '.join(FLIGHT_COLUMNS)}, "
        + ", ".join(enc + scaled)
        + ", is_delayed, route FROM clean"
    )


CLEAN_FLIGHTS_SQL = _clean_flights_sql()


def _clean_fit_stats_sql() -> str:
    parts = []
    for i, c in enumerate(MEASURES):
        if c in CLIPPED_MEASURES:
            q = (
                f"(SELECT q1_{c} FROM q) AS q1, (SELECT q3_{c} FROM q) AS q3, "
                f"(SELECT q1_{c} - 1.5 * (q3_{c} - q1_{c}) FROM q) AS lower_fence, "
                f"(SELECT q3_{c} + 1.5 * (q3_{c} - q1_{c}) FROM q) AS upper_fence"
            )
        else:
            q = "CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS lower_fence, CAST(NULL AS DOUBLE) AS upper_fence"
        parts.append(
            f"SELECT {i} AS pos, '{c}' AS variable, (SELECT m_{c} FROM med) AS median, {q}, "
            f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_pop(CAST({c} AS DOUBLE)) AS std_pop FROM clean"
        )
    return (
        f"WITH {CLEAN_CTE} SELECT variable, median, q1, q3, lower_fence, upper_fence, mean, std_pop "
        f"FROM ({' UNION ALL '.join(parts)}) ORDER BY pos"
    )


CLEAN_FIT_STATS_SQL = _clean_fit_stats_sql()


# ---------------------------------------------------------------- preparation outputs


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard preparation of every flight record (repeats kept)."""
    return clean(spark, data_dir)


def clean_flights_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard preparation with sketch-based medians and quartiles (rank error 0.1%), one pass each."""
    return clean_table(spark, data_dir, exact=False, rel_error=0.001)[0]


def clean_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians, quartiles and fences, means and population deviations applied by the preparation."""
    _, fit = clean_table(spark, data_dir)
    return clean_fit_frame(spark, fit)


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionaries behind the ``_enc`` columns: (column_name, value, code)."""
    _, fit = clean_table(spark, data_dir)
    return fit.codes.to_frame(spark)


def _dictionary_sql() -> str:
    from contrail.schema import CATEGORY_COLUMNS

    parts = [
        f"SELECT DISTINCT '{c}' AS column_name, coalesce({c}, 'nan') AS value FROM flight_log" for c in CATEGORY_COLUMNS
    ]
    return (
        "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE \"binary\") - 1 AS INTEGER) AS code "
        f"FROM ({' UNION ALL '.join(parts)})"
    )


LABEL_DICTIONARY_SQL = _dictionary_sql()


# ---------------------------------------------------------------- overview

KPI_SUMMARY_SQL = f"""
WITH {CLEAN_CTE}
SELECT count(flight_id) AS flights, sum(revenue_usd) AS total_revenue, CAST(sum(passengers) AS DOUBLE) AS total_passengers,
       avg(customer_rating) AS avg_rating, avg(delay_minutes) AS avg_delay
FROM clean
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: flights, total revenue, total passengers, mean rating, mean delay."""
    return clean(spark, data_dir, "flight_id", "revenue_usd", "passengers", "customer_rating", "delay_minutes").agg(
        F.count("flight_id").alias("flights"),
        F.sum("revenue_usd").alias("total_revenue"),
        F.sum("passengers").cast("double").alias("total_passengers"),
        F.avg("customer_rating").alias("avg_rating"),
        F.avg("delay_minutes").alias("avg_delay"),
    )


STATUS_SHARE_SQL = f"""
WITH {CLEAN_CTE}
SELECT on_time_status, count(*) AS flights, count(*) / sum(count(*)) OVER () AS share
FROM clean WHERE on_time_status IS NOT NULL GROUP BY on_time_status
ORDER BY flights DESC, on_time_status
"""


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per on-time status and each status's share, largest first."""
    grouped = group_stats(
        clean(spark, data_dir, "on_time_status"), {"on_time_status": F.col("on_time_status")}, {"flights": F.count(F.lit(1))}
    )
    return share_of_total(grouped, "flights").orderBy(F.col("flights").desc(), "on_time_status")


MONTHLY_REVENUE_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT *, CAST(list_position(['january','february','march','april','may','june','july','august',
  'september','october','november','december'], lower(month)) AS INTEGER) AS month_number FROM clean)
SELECT month, month_number, sum(revenue_usd) AS total_revenue
FROM m WHERE month_number IS NOT NULL GROUP BY month, month_number ORDER BY month_number, month
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per full month name in calendar order (years pooled)."""
    df = clean(spark, data_dir, "month", "revenue_usd").withColumn("month_number", S.month_number(F.col("month")))
    out = group_stats(
        df.where(F.col("month_number").isNotNull()),
        {"month": F.col("month"), "month_number": F.col("month_number")},
        {"total_revenue": F.sum("revenue_usd")},
    )
    return out.orderBy("month_number", "month")


REVENUE_BY_AIRCRAFT_SQL = f"""
WITH {CLEAN_CTE}
SELECT aircraft_type, sum(revenue_usd) AS total_revenue FROM clean WHERE aircraft_type IS NOT NULL GROUP BY aircraft_type
"""


def revenue_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per aircraft type."""
    return group_stats(
        clean(spark, data_dir, "aircraft_type", "revenue_usd"), {"aircraft_type": F.col("aircraft_type")}, {"total_revenue": F.sum("revenue_usd")}
    )


# ---------------------------------------------------------------- analysis

ROUTE_TYPE_MONTH_STATS_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT *, CAST(list_position(['january','february','march','april','may','june','july','august',
  'september','october','november','december'], lower(month)) AS INTEGER) AS month_number FROM clean)
SELECT route_type, month, sum(revenue_usd) AS total_revenue, avg(passengers) AS avg_passengers,
       count(flight_id) AS num_flights, avg(customer_rating) AS avg_rating
FROM m WHERE route_type IS NOT NULL AND month_number IS NOT NULL
GROUP BY route_type, month, month_number ORDER BY route_type, month_number, month
"""


def route_type_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route type and month: revenue, mean passengers, flights, mean rating."""
    df = clean(spark, data_dir, "route_type", "month", "revenue_usd", "passengers", "flight_id", "customer_rating").withColumn("month_number", S.month_number(F.col("month")))
    out = group_stats(
        df.where(F.col("month_number").isNotNull()),
        {"route_type": F.col("route_type"), "month": F.col("month"), "_mn": F.col("month_number")},
        {
            "total_revenue": F.sum("revenue_usd"),
            "avg_passengers": F.avg("passengers"),
            "num_flights": F.count("flight_id"),
            "avg_rating": F.avg("customer_rating"),
        },
    )
    return out.orderBy("route_type", "_mn", "month").drop("_mn")


AIRCRAFT_STATS_SQL = f"""
WITH {CLEAN_CTE}
SELECT aircraft_type, count(flight_id) AS flights, sum(revenue_usd) AS total_revenue, avg(revenue_usd) AS avg_revenue,
       avg(passengers) AS avg_passengers, avg(delay_minutes) AS avg_delay, avg(customer_rating) AS avg_rating
FROM clean WHERE aircraft_type IS NOT NULL GROUP BY aircraft_type
"""


def aircraft_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft type: flights, total and mean revenue, mean passengers, delay and rating."""
    return group_stats(
        clean(spark, data_dir, "aircraft_type", "flight_id", "revenue_usd", "passengers", "delay_minutes", "customer_rating"),
        {"aircraft_type": F.col("aircraft_type")},
        {
            "flights": F.count("flight_id"),
            "total_revenue": F.sum("revenue_usd"),
            "avg_revenue": F.avg("revenue_usd"),
            "avg_passengers": F.avg("passengers"),
            "avg_delay": F.avg("delay_minutes"),
            "avg_rating": F.avg("customer_rating"),
        },
    )


DELAY_CATEGORY_STATS_SQL = f"""
WITH {CLEAN_CTE}
SELECT delay_category, count(flight_id) AS flights, avg(delay_minutes) AS avg_delay, avg(revenue_usd) AS avg_revenue,
       avg(customer_rating) AS avg_rating
FROM clean WHERE delay_category IS NOT NULL GROUP BY delay_category
"""


def delay_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delay category ('None' is a category): flights, mean delay, revenue and rating."""
    return group_stats(
        clean(spark, data_dir, "delay_category", "flight_id", "delay_minutes", "revenue_usd", "customer_rating"),
        {"delay_category": F.col("delay_category")},
        {
            "flights": F.count("flight_id"),
            "avg_delay": F.avg("delay_minutes"),
            "avg_revenue": F.avg("revenue_usd"),
            "avg_rating": F.avg("customer_rating"),
        },
    )


DELAY_CATEGORY_SHARE_SQL = f"""
WITH {CLEAN_CTE}
SELECT delay_category, count(flight_id) AS flights, count(flight_id) / sum(count(flight_id)) OVER () AS share
FROM clean WHERE delay_category IS NOT NULL GROUP BY delay_category
ORDER BY flights DESC, delay_category
"""


def delay_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delay category's share of flights (the pie chart's numbers)."""
    grouped = group_stats(
        clean(spark, data_dir, "delay_category", "flight_id"), {"delay_category": F.col("delay_category")}, {"flights": F.count("flight_id")}
    )
    return share_of_total(grouped, "flights").orderBy(F.col("flights").desc(), "delay_category")


WEATHER_DELAY_RATE_SQL = f"""
WITH {CLEAN_CTE}
SELECT weather_condition, count(flight_id) AS flights, avg(delay_minutes) AS avg_delay,
       100.0 * sum(is_delayed) / count(*) AS pct_delayed
FROM clean WHERE weather_condition IS NOT NULL GROUP BY weather_condition
"""


def weather_delay_rate_of(df: DataFrame) -> DataFrame:
    """Per weather condition: flights, mean delay, percent delayed (null status counts as not delayed)."""
    return group_stats(
        df,
        {"weather_condition": F.col("weather_condition")},
        {
            "flights": F.count("flight_id"),
            "avg_delay": F.avg("delay_minutes"),
            "pct_delayed": F.lit(100.0) * F.avg(S.flag(F.col("on_time_status"), "Delayed")),
        },
    )


def weather_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate by weather over the dashboard table."""
    return weather_delay_rate_of(clean(spark, data_dir, "weather_condition", "flight_id", "delay_minutes", "on_time_status"))


TOP_ROUTES_BY_REVENUE_SQL = f"""
WITH {CLEAN_CTE}
SELECT route, sum(revenue_usd) AS total_revenue FROM clean WHERE route IS NOT NULL
GROUP BY route ORDER BY total_revenue DESC, route LIMIT 10
"""


def top_routes_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` routes with the highest total revenue, ties by route (a top-k, not a full sort)."""
    grouped = group_stats(clean(spark, data_dir, "route", "revenue_usd"), {"route": F.col("route")}, {"total_revenue": F.sum("revenue_usd")})
    return grouped.orderBy(F.col("total_revenue").desc(), "route").limit(k)


def _corr_pairs_sql() -> str:
    parts = []
    for i, a in enumerate(MEASURES):
        for b in MEASURES[:i]:
            parts.append(
                f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS r FROM clean"
            )
    return f"WITH {CLEAN_CTE} " + " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_pairs_sql()


def correlation_matrix_of(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every pair (strict lower triangle) over pairwise-complete rows, one aggregate."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i]]
    aggs = [F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{i}") for i, (a, b) in enumerate(pairs)]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(a).alias("var_a"),
                F.lit(b).alias("var_b"),
                F.when(~F.isnan(F.col(f"r{i}")), F.col(f"r{i}")).alias("r"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return one.select(F.inline(rows)).orderBy("_pos").drop("_pos")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of the ten prepared measures (45 pairs)."""
    return correlation_matrix_of(clean(spark, data_dir, *MEASURES), MEASURES)


DISTINCT_MONTHS_SQL = f"""
WITH {CLEAN_CTE}
SELECT month, CAST(list_position(['january','february','march','april','may','june','july','august',
  'september','october','november','december'], lower(month)) AS INTEGER) AS month_number
FROM (SELECT DISTINCT month FROM clean WHERE month IS NOT NULL)
ORDER BY month_number NULLS LAST, month
"""


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct month texts in calendar order, as the month selector offers them."""
    months = clean(spark, data_dir, "month").where(F.col("month").isNotNull()).select("month").distinct()
    return months.withColumn("month_number", S.month_number(F.col("month"))).orderBy(
        F.col("month_number").asc_nulls_last(), "month"
    )
