"""Column expressions used across the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"


def col_of(name_or_col: str | Column) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    return F.col(quote(name))


def normalize_label(label: str | Column) -> Column:
    """Statement label -> column name.

    Each space becomes an underscore, letters are lower-cased and runs of
    underscores collapse to one.  Nothing is trimmed and camel case is not
    split, so ``BasicEPS`` becomes ``basiceps``.
    """
    return F.regexp_replace(F.lower(F.replace(col_of(label), F.lit(" "), F.lit("_"))), "_+", "_")


def normalize_name(label: str) -> str:
    """The same rule as :func:`normalize_label`, for names already on the driver."""
    import re
    return re.sub("_+", "_", label.replace(" ", "_").lower())


UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Zulu")


def session_is_utc() -> bool:
    """Whether the active session's time zone is UTC.

    Then a UTC wall-clock TIMESTAMP_NTZ casts to the right instant for free,
    and the zone conversions below can use the faster instant-based functions.
    """
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in UTC_NAMES


def trading_date(ts: str | Column, tz: str = NEW_YORK) -> Column:
    """Calendar date of a UTC wall-clock timestamp in the exchange's zone.

    With a UTC session this is ``from_utc_timestamp`` over the instant, which
    is several times faster than the general wall-clock conversion used
    otherwise; both give the same dates, daylight saving included.
    """
    if session_is_utc():
        return F.to_date(F.from_utc_timestamp(col_of(ts).cast("timestamp"), tz))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), col_of(ts)))


def local_midnight_utc(day: str | Column, tz: str = NEW_YORK) -> Column:
    """Midnight of a local trading day, expressed as UTC wall-clock time."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), col_of(day).cast("timestamp_ntz"))


def as_instant(ts: str | Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ -> TIMESTAMP, independent of the session zone.

    Event-time watermarks need a TIMESTAMP column.
    """
    if session_is_utc():
        return col_of(ts).cast("timestamp")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), col_of(ts)).cast("timestamp")


def nan_to_null(value: str | Column) -> Column:
    c = col_of(value)
    return F.when(~F.isnan(c), c)


def ts_literal(value: str) -> Column:
    """A TIMESTAMP_NTZ literal from text such as ``2010-01-01`` or ``2024-12-31 00:00``."""
    return F.lit(value).cast("timestamp_ntz")


def joined_rules(rules: list[tuple[str, Column]]) -> Column:
    """Comma-joined names of the rules whose condition holds, in the given order.

    A null condition counts as passing.  Returns null when nothing fails.
    """
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)
