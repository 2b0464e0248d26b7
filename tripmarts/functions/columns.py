"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
never leave the JVM. None depends on the session time zone or on the ANSI setting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripmarts import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, independent of the session and the Python time zone."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ") if isinstance(
        value, dt.datetime) else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def strict_cast(c: str | Column, to: DataType | str, what: str = "value") -> Column:
    """Cast that raises on a value the target type cannot hold, whatever the ANSI setting.

    NULL stays NULL; a non-NULL value whose cast fails raises instead of turning into NULL.
    """
    c = col(c)
    casted = c.try_cast(to)
    return F.when(c.isNull(), casted).otherwise(
        F.coalesce(casted, F.raise_error(F.concat(F.lit(f"cannot cast {what}: "), c.cast("string"))).cast(to))
    )


def rounded_int(c: str | Column, what: str = "value") -> Column:
    """Double to integer, halves to even, strictly."""
    return strict_cast(F.bround(col(c), 0), "int", what)


def base_name(path: str | Column) -> Column:
    """File name after the last '/', or the whole text when there is none."""
    return F.substring_index(col(path), "/", -1)


def hash_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '|'; NULL parts are skipped."""
    return F.md5(F.concat_ws("|", *[col(p).cast("string") for p in parts]))


def month_text(c: str | Column) -> Column:
    """A date as 'yyyy-MM-dd' text, the form months take inside grain keys."""
    return F.date_format(col(c), "yyyy-MM-dd")


def trip_id(service_type: str | Column, source_file: str | Column, source_row_number: str | Column) -> Column:
    """Stable trip id: MD5 of service type, file base name and raw row number, pipe-separated."""
    service = F.lit(service_type) if isinstance(service_type, str) else service_type
    return F.md5(F.concat_ws("|", service, base_name(source_file), col(source_row_number).cast("string")))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch of a zone-less time, truncated to its second.

    Read as wall clock: the session time zone and daylight-saving changes have no effect.
    """
    return F.unix_timestamp(col(ts).cast("timestamp_ntz"))


def trip_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole-second boundaries crossed between pickup and dropoff, in minutes."""
    return ((epoch_seconds(dropoff) - epoch_seconds(pickup)).cast("double") / F.lit(60.0))


def decode_operator(licence: str | Column, mapping: Mapping[str, str] | None = None) -> Column:
    """Licence code to operator by exact text; unknown or NULL codes take the fallback."""
    mapping = dict(mapping or config.OPERATOR_BY_LICENCE)
    licence = col(licence)
    expr = None
    for code, name in mapping.items():
        expr = (F.when(licence == code, F.lit(name)) if expr is None
                else expr.when(licence == code, F.lit(name)))
    return expr.otherwise(F.lit(config.FALLBACK_OPERATOR))


def sum_treating_null_as_zero(parts: Iterable[str | Column]) -> Column:
    """Left-to-right sum of the parts with each NULL counted as 0.0."""
    total = None
    for p in parts:
        term = F.coalesce(col(p).cast("double"), F.lit(0.0))
        total = term if total is None else total + term
    return total


def app_total_amount(fare="fare_amount", tolls="tolls_amount", sales_tax="sales_tax",
                     congestion="congestion_surcharge", airport_fee="airport_fee", tips="tip_amount") -> Column:
    """Total charged on an app trip: fare, tolls, sales tax, congestion, airport fee, tips."""
    return sum_treating_null_as_zero([fare, tolls, sales_tax, congestion, airport_fee, tips])


def day_of_week_sunday0(ts: str | Column) -> Column:
    """Weekday with Sunday 0 to Saturday 6."""
    return F.dayofweek(col(ts)) - 1


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def positive_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator when the divisor is strictly positive, else NULL."""
    d = col(denominator)
    return F.when(d > 0, col(numerator).cast("double") / d.cast("double"))


def is_airport(pickup_zone: str | Column, dropoff_zone: str | Column,
               airports: Iterable[int] = config.AIRPORT_ZONE_IDS) -> Column:
    ids = list(airports)
    return col(pickup_zone).isin(ids) | col(dropoff_zone).isin(ids)


def round2(c: str | Column) -> Column:
    return F.round(col(c), 2)
