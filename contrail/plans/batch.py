"""Batch-report queries over the ``prep`` table (flights with passengers > 0).

Each query is a function ``(spark, data_dir) -> DataFrame`` reading the
Parquet tables in ``data_dir``. Text keys here follow the batch reports'
comparison rules: case-sensitive, trailing blanks ignored (and shown without
them), leading blanks significant. Where SQL can state a result, a DuckDB
statement over the same tables (views named after them) sits beside the query
as ``<NAME>_SQL``; the tests compare the two.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.frames import small_frame
from contrail.functions import distributions as D
from contrail.functions import scalars as S
from contrail.operators.aggregate import group_stats, running_total_small
from contrail.operators.prepare import prep_flights
from contrail.session import broadcast_if_small
from contrail.sources.sinks import save_table
from contrail.sources.tables import city_roles, flight_log

# The prepared batch table in DuckDB, shared by the reference statements below.
PREPARED_FLIGHTS_CTE = """
prep AS (
  SELECT *,
    NULLIF(concat_ws(' -> ', NULLIF(trim(departure_city), ''), NULLIF(trim(arrival_city), '')), '') AS route,
    CASE WHEN delay_minutes > -1 THEN ln(delay_minutes + 1) END AS delay_log,
    CASE WHEN seat_capacity > 0 THEN passengers / seat_capacity END AS load_ratio,
    coalesce(sqrt(greatest(delay_minutes, 0)), 0) + coalesce(sqrt(greatest(revenue_usd, 0)), 0)
      + coalesce(sqrt(greatest(fuel_consumption_liters, 0)), 0)
      AS composite_ops_index,
    CASE WHEN rtrim(on_time_status) = 'Delayed' THEN 1 ELSE 0 END AS is_delayed,
    CASE rtrim(delay_category) WHEN 'Severe' THEN 'Intarziere severa' WHEN 'Moderate' THEN 'Intarziere moderata'
      WHEN 'Minor' THEN 'Intarziere minora' WHEN 'None' THEN 'Fara intarziere' ELSE 'Necunoscut' END AS delay_category_label,
    CASE WHEN revenue_usd IS NULL THEN NULL WHEN revenue_usd < 50000 THEN 'Venit mic'
      WHEN revenue_usd < 200000 THEN 'Venit mediu' ELSE 'Venit mare' END AS revenue_band,
    CASE rtrim(on_time_status) WHEN 'On Time' THEN 'La timp' WHEN 'Delayed' THEN 'Intarziat' ELSE 'Alt status' END
      AS on_time_status_label
  FROM flight_log
  WHERE passengers > 0
)
"""


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ``prep`` table of ``data_dir``'s flight log."""
    return prep_flights(flight_log(spark, data_dir))


# ---------------------------------------------------------------- prep table

PREP_FLIGHTS_SQL = f"WITH {PREPARED_FLIGHTS_CTE} SELECT * FROM prep"


def prep_flights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch preparation: drop flights without passengers, derive route, log delay,
    load ratio, composite index, delay flag and the three format labels; saved as ``flights_prep``."""
    return save_table(prepared(spark, data_dir), "flights_prep")


INTERNATIONAL_FLIGHTS_SQL = f"WITH {PREPARED_FLIGHTS_CTE} SELECT * FROM prep WHERE rtrim(route_type) = 'International'"


def international_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared flights whose route type is International (trailing blanks ignored); saved as ``intl_only``."""
    return save_table(prepared(spark, data_dir).where(F.rtrim("route_type") == "International"), "intl_only")


# ---------------------------------------------------------------- flagship

ROUTE_SUMMARY_SQL = """
SELECT rtrim(departure_city) AS departure_city, rtrim(arrival_city) AS arrival_city,
       count(*) AS num_flights, sum(revenue_usd) AS total_revenue,
       avg(delay_minutes) AS avg_delay, avg(customer_rating) AS avg_rating
FROM flight_log
WHERE passengers > 0
GROUP BY rtrim(departure_city), rtrim(arrival_city)
HAVING count(*) >= 3
ORDER BY total_revenue DESC NULLS LAST, departure_city ASC NULLS FIRST, arrival_city ASC NULLS FIRST
"""


def route_summary_of(prep: DataFrame, min_flights: int = 3) -> DataFrame:
    """Per (departure, arrival) city pair with at least ``min_flights`` rows:
    flights, total revenue, mean delay and mean rating, by revenue descending.

    SQL grouping: a null city is its own group. Partial aggregation runs
    map-side, so the busiest route is combined inside each task first.
    """
    grouped = group_stats(
        prep,
        {"departure_city": S.sas_key(F.col("departure_city")), "arrival_city": S.sas_key(F.col("arrival_city"))},
        {
            "num_flights": F.count(F.lit(1)),
            "total_revenue": F.sum("revenue_usd"),
            "avg_delay": F.avg("delay_minutes"),
            "avg_rating": F.avg("customer_rating"),
        },
        drop_null_keys=False,
    )
    return grouped.where(F.col("num_flights") >= min_flights).orderBy(
        F.col("total_revenue").desc_nulls_last(),
        F.col("departure_city").asc_nulls_first(),
        F.col("arrival_city").asc_nulls_first(),
    )


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship route summary over the batch-prepared flights."""
    return route_summary_of(prepared(spark, data_dir))


# ---------------------------------------------------------------- fleet profile and merges

AIRCRAFT_PROFILE_SQL = """
SELECT rtrim(aircraft_type) AS aircraft_type, count(*) AS freq, avg(revenue_usd) AS avg_revenue,
       avg(delay_minutes) AS avg_delay, avg(passengers) AS avg_pax, sum(revenue_usd) AS sum_revenue
FROM flight_log
WHERE passengers > 0 AND aircraft_type IS NOT NULL
GROUP BY rtrim(aircraft_type)
"""


def aircraft_profile_of(prep: DataFrame) -> DataFrame:
    """Per aircraft type: rows, mean revenue, delay and passengers, total revenue."""
    return group_stats(
        prep,
        {"aircraft_type": S.sas_key(F.col("aircraft_type"))},
        {
            "freq": F.count(F.lit(1)),
            "avg_revenue": F.avg("revenue_usd"),
            "avg_delay": F.avg("delay_minutes"),
            "avg_pax": F.avg("passengers"),
            "sum_revenue": F.sum("revenue_usd"),
        },
    )


def aircraft_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet profile lookup of the batch report; saved as ``aircraft_profile``."""
    return save_table(aircraft_profile_of(prepared(spark, data_dir)), "aircraft_profile")


FLEET_REVENUE_DEVIATION_SQL = f"""
WITH {PREPARED_FLIGHTS_CTE},
profile AS ({AIRCRAFT_PROFILE_SQL})
SELECT p.flight_id, p.route, p.aircraft_type, p.revenue_usd, a.avg_revenue,
       p.revenue_usd - a.avg_revenue AS rev_vs_fleet_avg
FROM prep p LEFT JOIN profile a ON rtrim(p.aircraft_type) = a.aircraft_type
"""


def _profile_side(prep: DataFrame) -> DataFrame:
    """The fleet profile as a join side, broadcast only after its size is checked."""
    side = aircraft_profile_of(prep).select(
        F.col("aircraft_type").alias("_type_key"), F.col("avg_revenue").alias("_avg_revenue")
    )
    return broadcast_if_small(side.persist())


def fleet_revenue_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared flight with its aircraft type's mean revenue and its deviation from it.

    Left join: flights without a type keep a null profile.
    """
    prep = prepared(spark, data_dir)
    joined = prep.join(_profile_side(prep), S.sas_key(F.col("aircraft_type")) == F.col("_type_key"), "left")
    return save_table(joined.select(
        "flight_id",
        "route",
        "aircraft_type",
        "revenue_usd",
        F.col("_avg_revenue").alias("avg_revenue"),
        (F.col("revenue_usd") - F.col("_avg_revenue")).alias("rev_vs_fleet_avg"),
    ), "flights_merged")


FLEET_JOIN_SQL = f"""
WITH {PREPARED_FLIGHTS_CTE},
profile AS ({AIRCRAFT_PROFILE_SQL})
SELECT p.flight_id, p.route, p.revenue_usd, a.avg_revenue AS fleet_avg_revenue
FROM prep p JOIN profile a ON rtrim(p.aircraft_type) = a.aircraft_type
"""


def fleet_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of prepared flights with the fleet profile."""
    prep = prepared(spark, data_dir)
    joined = prep.join(_profile_side(prep), S.sas_key(F.col("aircraft_type")) == F.col("_type_key"), "inner")
    return save_table(
        joined.select("flight_id", "route", "revenue_usd", F.col("_avg_revenue").alias("fleet_avg_revenue")), "sql_join_demo"
    )


# ---------------------------------------------------------------- frequency tables and reports

INTERNATIONAL_FREQUENCIES_SQL = f"""
WITH {PREPARED_FLIGHTS_CTE},
intl AS (SELECT * FROM prep WHERE rtrim(route_type) = 'International'),
u AS (
  SELECT 'route_type' AS variable, rtrim(route_type) AS value, count(*) AS frequency, min(route_type) AS first_raw
  FROM intl WHERE route_type IS NOT NULL GROUP BY rtrim(route_type)
  UNION ALL
  SELECT 'on_time_status', on_time_status_label, count(*), min(on_time_status)
  FROM intl WHERE on_time_status IS NOT NULL GROUP BY on_time_status_label
)
SELECT variable, value, frequency,
       sum(frequency) OVER (PARTITION BY variable ORDER BY first_raw ROWS UNBOUNDED PRECEDING) AS cumulative_frequency
FROM u
"""


def international_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way frequency tables of route type and status label over international flights.

    Both tables come from one scan: each row is unpivoted into its two
    (variable, value) pairs, then counted. The running sum runs over the
    grouped rows only.
    """
    intl = international_flights(spark, data_dir)
    pairs = intl.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("route_type").alias("variable"),
                    S.sas_key(F.col("route_type")).alias("value"),
                    F.col("route_type").alias("raw"),
                ),
                F.struct(
                    F.lit("on_time_status").alias("variable"),
                    F.when(F.col("on_time_status").isNotNull(), F.col("on_time_status_label")).alias("value"),
                    F.col("on_time_status").alias("raw"),
                ),
            )
        )
    ).where(F.col("raw").isNotNull())
    counted = pairs.groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("frequency"), F.min("raw").alias("_first_raw")
    )
    out = running_total_small(counted, "variable", [F.col("_first_raw")], "frequency", "cumulative_frequency")
    return out.select("variable", "value", "frequency", "cumulative_frequency").orderBy(
        F.col("variable").desc(), "cumulative_frequency"
    )


PUNCTUALITY_REPORT_SQL = f"""
WITH {PREPARED_FLIGHTS_CTE}
SELECT rtrim(route_type) AS route_type, on_time_status_label AS status_label,
       sum(revenue_usd) AS total_revenue, avg(delay_minutes) AS avg_delay,
       CAST(sum(passengers) AS BIGINT) AS total_passengers
FROM prep
WHERE route_type IS NOT NULL AND on_time_status IS NOT NULL
GROUP BY rtrim(route_type), on_time_status_label
ORDER BY route_type, min(on_time_status)
"""


def punctuality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route type and on-time status label: total revenue, mean delay, total passengers."""
    prep = prepared(spark, data_dir).where(F.col("on_time_status").isNotNull())
    out = group_stats(
        prep,
        {"route_type": S.sas_key(F.col("route_type")), "status_label": F.col("on_time_status_label")},
        {
            "total_revenue": F.sum("revenue_usd"),
            "avg_delay": F.avg("delay_minutes"),
            "total_passengers": F.sum("passengers"),
            "_first_raw": F.min("on_time_status"),
        },
    )
    return out.orderBy("route_type", "_first_raw").drop("_first_raw")


ROUTE_DELAY_STATS_SQL = f"""
WITH {PREPARED_FLIGHTS_CTE}
SELECT rtrim(route_type) AS route_type, delay_category_label AS delay_label, count(*) AS freq,
       avg(revenue_usd) AS mean_revenue, avg(delay_minutes) AS mean_delay, avg(customer_rating) AS mean_rating,
       count(revenue_usd) AS n_revenue, min(revenue_usd) AS min_revenue, max(revenue_usd) AS max_revenue
FROM prep
WHERE route_type IS NOT NULL AND delay_category IS NOT NULL
GROUP BY rtrim(route_type), delay_category_label
"""


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route type and delay-category label: flights, means, and revenue count, min, max."""
    prep = prepared(spark, data_dir).where(F.col("delay_category").isNotNull())
    return save_table(group_stats(
        prep,
        {"route_type": S.sas_key(F.col("route_type")), "delay_label": F.col("delay_category_label")},
        {
            "freq": F.count(F.lit(1)),
            "mean_revenue": F.avg("revenue_usd"),
            "mean_delay": F.avg("delay_minutes"),
            "mean_rating": F.avg("customer_rating"),
            "n_revenue": F.count("revenue_usd"),
            "min_revenue": F.min("revenue_usd"),
            "max_revenue": F.max("revenue_usd"),
        },
    ), "stats_by_route")


CITY_ROLE_DEPARTURES_SQL = """
WITH d AS (
  SELECT rtrim(departure_city) AS city, count(*) AS n FROM flight_log WHERE passengers > 0 GROUP BY rtrim(departure_city)
)
SELECT coalesce(d.city, r.city) AS city, r.role, coalesce(d.n, 1) AS departures, coalesce(d.n, 0) AS matched_flights
FROM d FULL OUTER JOIN city_roles r ON d.city = rtrim(r.city)
"""


def city_role_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of departure cities with the city-role lookup, counted per (city, role).

    Departures are aggregated per city before the join, so the join sees one
    row per city instead of one per flight. A lookup city without flights
    counts 1 departure (its own joined row) and 0 matched flights.
    """
    prep = prepared(spark, data_dir)
    per_city = prep.groupBy(S.sas_key(F.col("departure_city")).alias("city")).agg(F.count(F.lit(1)).alias("n"))
    roles = city_roles(spark, data_dir).select(
        F.col("city").alias("_role_city"), S.sas_key(F.col("city")).alias("_role_key"), "role"
    )
    joined = per_city.join(roles, per_city["city"] == roles["_role_key"], "full")
    return save_table(joined.select(
        F.coalesce(F.col("city"), F.col("_role_city")).alias("city"),
        F.col("role"),
        F.coalesce(F.col("n"), F.lit(1)).cast("long").alias("departures"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("matched_flights"),
    ), "city_role")


REVENUE_BY_ROUTE_TYPE_SQL = """
SELECT rtrim(route_type) AS route_type, sum(revenue_usd) AS total_revenue
FROM flight_log WHERE passengers > 0 AND route_type IS NOT NULL
GROUP BY rtrim(route_type)
"""


def revenue_by_route_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per route type over the batch-prepared flights (the bar chart's numbers)."""
    return group_stats(
        prepared(spark, data_dir),
        {"route_type": S.sas_key(F.col("route_type"))},
        {"total_revenue": F.sum("revenue_usd")},
    )


# ---------------------------------------------------------------- statistics

DESCRIBE_NUMERIC_VARIABLES = ["delay_minutes", "revenue_usd", "passengers", "customer_rating"]

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS variable, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM flight_log WHERE passengers > 0"
    for c in DESCRIBE_NUMERIC_VARIABLES
)


def describe_frame(df: DataFrame, cols: list[str]) -> DataFrame:
    """N, mean, sample sd, min and max per column, one row per column in the given order.

    One aggregate computes every statistic of every column; the result is
    then unpivoted (a projection of a single row).
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(c).alias("variable"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return one.select(F.inline(rows)).orderBy("_pos").drop("_pos")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """N, mean, sample deviation, min and max of delay, revenue, passengers and rating."""
    return describe_frame(prepared(spark, data_dir), DESCRIBE_NUMERIC_VARIABLES)


CORRELATE_WITH_VARIABLES = ["revenue_usd", "delay_minutes", "passengers", "ticket_price_usd", "customer_rating"]
CORRELATE_WITH_TARGETS = ["fuel_consumption_liters", "flight_duration_minutes"]


def correlate_with_frame(df: DataFrame, variables: list[str], with_vars: list[str]) -> DataFrame:
    """Pearson r of each variable with each ``with`` variable over pairwise-complete rows,
    with the pair count and the two-sided p-value of t = r sqrt((n-2)/(1-r^2)).

    All pairs come from one aggregate; only the 2 x |pairs| statistics reach
    the Spark driver, which turns them into p-values.
    """
    aggs = []
    pairs = [(w, v) for w in with_vars for v in variables]
    for i, (w, v) in enumerate(pairs):
        x, y = F.col(w).cast("double"), F.col(v).cast("double")
        aggs += [F.corr(x, y).alias(f"r{i}"), F.count(F.when(x.isNotNull() & y.isNotNull(), 1)).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, (w, v) in enumerate(pairs):
        r, n = row[f"r{i}"], int(row[f"n{i}"])
        if r is None or math.isnan(r) or n < 2:
            r, p = None, None
        elif abs(r) >= 1.0:
            r, p = max(-1.0, min(1.0, r)), 0.0
        elif n <= 2:
            p = None
        else:
            t = r * math.sqrt((n - 2) / (1.0 - r * r))
            p = D.t_sf_two_sided(t, n - 2)
        out.append((w, v, r, n, p))
    return small_frame(
        df.sparkSession,
        out, "with_variable string, variable string, r double, n bigint, p_value double"
    )


def correlate_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of revenue, delay, passengers, price and rating with fuel and duration."""
    return correlate_with_frame(prepared(spark, data_dir), CORRELATE_WITH_VARIABLES, CORRELATE_WITH_TARGETS)


# ---------------------------------------------------------------- chart data

REVENUE_HISTOGRAM_BY_WIDTH_SQL = """
WITH v AS (SELECT revenue_usd AS x FROM flight_log WHERE passengers > 0 AND revenue_usd IS NOT NULL)
SELECT CAST(50000 * floor(x / 50000) AS DOUBLE) AS bin_start, count(*) AS count,
       100.0 * count(*) / (SELECT count(*) FROM v) AS percent
FROM v GROUP BY 1
"""


def histogram_by_width(df: DataFrame, col: str, width: float) -> DataFrame:
    """Count and percent of non-null values per fixed-width bin starting at multiples of ``width``."""
    x = F.col(col).cast("double")
    values = df.where(x.isNotNull())
    total = values.count()
    counted = values.groupBy((F.floor(x / F.lit(width)) * F.lit(width)).cast("double").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.withColumn("percent", F.lit(100.0) * F.col("count") / F.lit(float(max(total, 1))))


def revenue_histogram_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared revenue in 50,000 USD bins: count and percent."""
    return histogram_by_width(prepared(spark, data_dir), "revenue_usd", 50000.0)


NORMAL_DENSITY_CURVE_SQL = """
WITH s AS (
  SELECT avg(revenue_usd) AS m, stddev_samp(revenue_usd) AS sd, min(revenue_usd) AS lo, max(revenue_usd) AS hi
  FROM flight_log WHERE passengers > 0
)
SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199 AS x,
       exp(-0.5 * pow((lo + i * (hi - lo) / 199 - m) / sd, 2)) / (sd * sqrt(2 * pi())) AS density
FROM s, range(200) t(i)
"""


def normal_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Normal curve with the sample mean and deviation of ``col`` on an even grid over [min, max].

    One aggregate, then the grid is generated from that single row.
    """
    x = F.col(col).cast("double")
    stats = df.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    gx = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    dens = F.exp(F.lit(-0.5) * F.pow((gx - F.col("m")) / F.col("sd"), 2)) / (F.col("sd") * F.lit(math.sqrt(2 * math.pi)))
    return grid.where(F.col("sd").isNotNull()).select(F.col("point").cast("int"), gx.alias("x"), dens.alias("density"))


def normal_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal density overlay for the prepared revenue histogram."""
    return normal_density(prepared(spark, data_dir), "revenue_usd")


SCATTER_POINTS_SQL = """
SELECT flight_id, passengers, revenue_usd, on_time_status FROM flight_log
WHERE passengers > 0 AND revenue_usd IS NOT NULL
"""


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers against revenue per prepared flight, with the status to colour by."""
    return prepared(spark, data_dir).where(F.col("revenue_usd").isNotNull()).select(
        "flight_id", "passengers", "revenue_usd", "on_time_status"
    )
