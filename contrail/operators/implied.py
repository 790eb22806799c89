"""Values that the rest of a flight's record implies, and the stored ones that contradict them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.quantiles import exact_quantiles

PER_MINUTE = ["fuel_consumption_liters", "co2_emissions_kg"]


def usual_per_minute(flights: DataFrame, measures: list[str]) -> dict[str, dict[str, float]]:
    """For each measure, the exact median per minute of flight of every aircraft type that has one.

    All medians come from one distributed search, so a type that most flights
    use needs no task of its own. Aircraft types are few; they are listed on
    the Spark driver.
    """
    types = sorted(r[0] for r in flights.select("aircraft_type").distinct().collect() if r[0] is not None)
    rate = lambda m: F.col(m) / F.when(F.col("flight_duration_minutes") > 0, F.col("flight_duration_minutes"))
    values = {f"{m}_{i}": F.when(F.col("aircraft_type") == t, rate(m)) for m in measures for i, t in enumerate(types)}
    medians = exact_quantiles(flights, values, [0.5]) if values else {}
    found = {m: {t: medians[f"{m}_{i}", 0.5] for i, t in enumerate(types)} for m in measures}
    return {m: {t: v for t, v in by_type.items() if v is not None} for m, by_type in found.items()}


def implied_values(flights: DataFrame) -> dict[str, Column]:
    """The value that each of four measures should have by the rest of its record, null where that is unknown."""
    usual = usual_per_minute(flights, PER_MINUTE)

    def per_minute(measure: str) -> Column:
        rate = F.lit(None).cast("double")
        for name, value in usual[measure].items():
            rate = F.when(F.col("aircraft_type") == name, F.lit(value)).otherwise(rate)
        return F.col("flight_duration_minutes") * rate

    return {
        "revenue_usd": F.col("passengers") * F.col("ticket_price_usd"),
        "load_factor_pct": 100.0 * F.col("passengers") / F.when(F.col("seat_capacity") > 0, F.col("seat_capacity")),
        **{m: per_minute(m) for m in PER_MINUTE},
    }


def _implausible(value: Column, implied: Column, factor: float) -> Column:
    """True where a value is more than ``factor`` times off; never null."""
    off = (value > implied * factor) | (value < implied / factor)
    return F.coalesce((implied > 0) & off, F.lit(False))


def find_implausible(flights: DataFrame, implied: dict[str, Column], factor: float = 2.0) -> DataFrame:
    """One row per flight and value that is more than ``factor`` (above 1) times off its implied value."""
    if factor <= 1:
        raise ValueError("factor must be above 1")
    values = [F.struct(F.lit(c).alias("variable"), F.col(c).alias("value"), e.alias("implied")) for c, e in implied.items()]
    return flights.select("flight_id", F.inline(F.array(*values))).where(_implausible(F.col("value"), F.col("implied"), factor))


def repair_implausible(flights: DataFrame, implied: dict[str, Column], factor: float = 2.0) -> DataFrame:
    """The flights with implied values in place of those that ``find_implausible`` reports."""
    return flights.withColumns({c: F.when(_implausible(F.col(c), e, factor), e).otherwise(F.col(c)) for c, e in implied.items()})
