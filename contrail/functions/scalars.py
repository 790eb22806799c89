"""Scalar column expressions used across the flight jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first: position + 1 is the month number.
MONTH_NAMES = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]

# Labels of the batch report formats (Romanian, as the reports print them).
# Delay category: Severe, Moderate, Minor, None, anything else.
DELAY_CATEGORY_LABELS = {
    "Severe": "Intarziere severa",
    "Moderate": "Intarziere moderata",
    "Minor": "Intarziere minora",
    "None": "Fara intarziere",
}
DELAY_CATEGORY_OTHER = "Necunoscut"
# On-time status: On Time, Delayed, anything else.
STATUS_LABELS = {"On Time": "La timp", "Delayed": "Intarziat"}
STATUS_OTHER = "Alt status"
# Revenue bands: below 50,000; 50,000 to below 200,000; 200,000 and above.
REVENUE_BAND_EDGES = [50000.0, 200000.0]
REVENUE_BAND_LABELS = ["Venit mic", "Venit mediu", "Venit mare"]
# Delay bands, defined by the batch formats but not applied by its reports.
DELAY_BAND_EDGES = [30.0, 120.0]
DELAY_BAND_LABELS = ["Sub 30 min", "30-119 min", "120+ min"]

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_iso_date(c: Column) -> Column:
    """``YYYY-MM-DD`` text to a date; any other text (or an impossible date) to null."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def month_number(c: Column) -> Column:
    """1-12 for a full English month name in any letter case, else null (``Apr`` too)."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.nullif(F.array_position(names, F.lower(c)), F.lit(0)).cast("int")


def route_label(a: Column, b: Column, sep: str = " -> ") -> Column:
    """``a -> b``; null when either side is null."""
    return F.concat(a, F.lit(sep), b)


def join_nonblank(sep: str, *cols: Column) -> Column:
    """Trim each part, skip blank or null parts, join the rest; null when none is left."""
    parts = [F.nullif(F.trim(c), F.lit("")) for c in cols]
    return F.nullif(F.concat_ws(sep, *parts), F.lit(""))


def flag(c: Column, value: str) -> Column:
    """1 when ``c`` equals ``value``, otherwise 0 (a null counts as no match)."""
    return F.when(c == F.lit(value), 1).otherwise(0).cast("int")


def log_plus_one(c: Column) -> Column:
    """ln(x + 1); null when x is null or x <= -1."""
    return F.when(c > -1, F.log1p(c))


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / den when den > 0, else null."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def composite_index(*cols: Column) -> Column:
    """Sum of sqrt(max(x, 0)) over the non-null inputs; 0 when all are null.

    Written unrolled (not as a higher-order function) so it stays in codegen.
    """
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.sqrt(F.greatest(c.cast("double"), F.lit(0.0))), F.lit(0.0))
    return total


def sas_key(c: Column) -> Column:
    """A text key compared the way the batch reports compare it: trailing blanks ignored."""
    return F.rtrim(c)


def map_labels(c: Column, mapping: dict[str, str], other: str) -> Column:
    """Label lookup on a key with trailing blanks ignored; unmatched values (and null) get ``other``."""
    key = F.rtrim(c)
    expr = None
    for value, label in mapping.items():
        expr = (F.when(key == F.lit(value), F.lit(label))) if expr is None else expr.when(key == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(other))


def bin_ranges(c: Column, edges: list[float], labels: list[str]) -> Column:
    """Left-closed bands open at both ends; null stays null."""
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def wkt_point(lon: Column, lat: Column) -> Column:
    """WKT ``POINT (lon lat)`` with shortest round-trip decimals."""
    return F.concat(F.lit("POINT ("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")"))


def wkt_line(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """WKT ``LINESTRING (lon1 lat1, lon2 lat2)``."""
    return F.concat(
        F.lit("LINESTRING ("),
        lon1.cast("string"), F.lit(" "), lat1.cast("string"), F.lit(", "),
        lon2.cast("string"), F.lit(" "), lat2.cast("string"), F.lit(")"),
    )


def round_columns(df, digits: int = 2, cols: list[str] | None = None):
    """Round numeric columns half to even at ``digits`` places, for display only."""
    from pyspark.sql import types as T

    names = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType))]
    return df.withColumns({c: F.bround(F.col(c), digits) for c in names})


def format_value(c: Column, style: str, digits: int = 2) -> Column:
    """Display text of a number: ``currency`` ($1,234), ``thousands`` (1,234), ``fixed`` (1234.56),
    ``percent`` (12.34%) or ``scientific`` (1.23e+04)."""
    if style == "currency":
        return F.concat(F.lit("$"), F.format_number(c, 0))
    if style == "thousands":
        return F.format_number(c, 0)
    if style == "fixed":
        return F.format_string(f"%.{digits}f", c)
    if style == "percent":
        return F.concat(F.format_string(f"%.{digits}f", c * F.lit(100.0)), F.lit("%"))
    if style == "scientific":
        return F.format_string(f"%.{digits}e", c)
    raise ValueError(f"unknown style {style!r}")
