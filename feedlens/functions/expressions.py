"""Column expressions with the metric definitions the jobs share.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .periods import BUCKET_SECONDS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_view(action: str | Column = "action") -> Column:
    """Action exactly 'view' (case and spaces matter; null is not a view)."""
    return col(action) == F.lit("view")


def is_like(action: str | Column = "action") -> Column:
    return col(action) == F.lit("like")


def count_views(action: str | Column = "action") -> Column:
    return F.count_if(is_view(action))


def count_likes(action: str | Column = "action") -> Column:
    return F.count_if(is_like(action))


def utc_day(ts: str | Column = "time") -> Column:
    """Calendar day of a timestamp in the (UTC) session time zone."""
    return F.to_date(col(ts))


def bucket_start(ts: str | Column = "time", seconds: int = BUCKET_SECONDS) -> Column:
    """Start of the fixed-width bucket holding ``ts`` (15 minutes by default)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(ts)) / F.lit(seconds)) * F.lit(seconds))


def hour_minute(ts: str | Column = "period") -> Column:
    return F.date_format(col(ts), "HH:mm")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; NULL (never NaN or infinity) when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def round_half_even(x: str | Column, places: int) -> Column:
    """Scale, round ties to even, unscale: the rounding of NumPy and pandas."""
    scale = float(10 ** places)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def plain_decimal_text(x: str | Column) -> Column:
    """A double as plain decimal text (never exponent form); NULL stays NULL.

    Goes through DECIMAL, which takes the shortest decimal form of the
    double, then trims trailing zeros. A fraction below 1 gets all 37 decimals,
    since its 17 significant digits may begin far behind the point.
    """
    fraction = (F.abs(col(x)) < 1) & (col(x) != 0)
    text = F.when(fraction, F.when(fraction, col(x)).cast("decimal(38,37)").cast("string")).otherwise(
        F.when(~fraction, col(x)).cast("decimal(38,18)").cast("string"))
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ".0")
    return F.when(col(x).isNull(), F.lit(None).cast("string")).otherwise(trimmed)


def latest_values(columns: list[str], order: str = "time") -> Column:
    """Aggregate: the struct of ``columns`` on the row with the greatest
    ``order``.  Ties on ``order`` are broken by the values themselves, so a
    retried task picks the same row."""
    values = F.struct(*[F.col(c) for c in columns])
    return F.max_by(values, F.struct(F.col(order), values))
