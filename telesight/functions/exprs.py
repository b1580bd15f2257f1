"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Rounding follows the dashboard's rules: whole numbers round
half up (``floor(x + 0.5)``), decimal places round half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from telesight.functions.constants import (
    CLOSED_STATUSES,
    CONNECTED_MIN_SECONDS,
    DEFAULT_TEMPERATURE_RISK,
    TEMPERATURE_RISK,
    TICKET,
)

# Unicode-aware white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Leading decimal number of a string, as parseFloat reads it.
_NUM_PREFIX = r"^[+-]?(\d+\.?\d*|\.\d+)"
# Leading integer of a string, as parseInt reads it.
_INT_PREFIX = r"^[+-]?\d+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d)).cast("date")


def lit_ts(t: dt.datetime | str) -> Column:
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    return F.lit(t).cast("timestamp_ntz")


def strip(c: str | Column) -> Column:
    """Trim all white space, tabs and Unicode spaces included."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def cut(c: str | Column, n: int) -> Column:
    """First n characters; null stays null."""
    return F.substring(col(c), 1, n)


def num_prefix(c: str | Column, kind: str = "double") -> Column:
    """Leading decimal number of the trimmed text ('0.5h' -> 0.5), else null."""
    s = F.regexp_extract(strip(c), _NUM_PREFIX, 0)
    return F.when(s != "", s.try_cast(kind))


def int_prefix(c: str | Column) -> Column:
    """Leading integer of the trimmed text ('3.7' -> 3), else null."""
    s = F.regexp_extract(strip(c), _INT_PREFIX, 0)
    return F.when(s != "", s.try_cast("bigint"))


def js_int(x: Column) -> Column:
    """Whole-number rounding, half up: floor(x + 0.5) as bigint."""
    return F.floor(x.cast("double") + F.lit(0.5)).cast("bigint")


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero to the given decimal places."""
    scale = float(10**places)
    d = x.cast("double")
    return F.signum(d) * F.floor(F.abs(d) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; 0 when the denominator is 0 or null."""
    d = den.cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(num.cast("double") / d)


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


# Exact decimal type used for rounded ratios, so 115/400 is 28.75% and
# rounds to 28.8 rather than to binary floating point's 28.7499...
EXACT = "decimal(28,8)"


def round_ratio(num: Column, den: Column, places: int, factor: int = 1) -> Column:
    """num x factor / den, rounded half away from zero in exact decimal
    arithmetic, as double; 0 for a zero or null denominator."""
    n, d = num.cast(EXACT), den.cast(EXACT)
    # Whole division, as a decimal quotient would be rounded before it is rounded to places.
    n, d = n * F.lit(factor * 10**places) * F.signum(d).cast("int"), F.abs(d)
    units = F.call_function("div", F.abs(n) * F.lit(2) + d, d * F.lit(2)) * F.signum(n).cast("int")
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(units / F.lit(float(10**places)))


def pct(num: Column, den: Column, places: int = 1) -> Column:
    """Percentage rounded half away from zero; 0 for a zero denominator."""
    return round_ratio(num, den, places, 100)


def money(c: str | Column) -> Column:
    """Exact decimal sum result output as double."""
    return col(c).cast("double")


def is_connected(duration: str | Column = "duration_seconds") -> Column:
    return col(duration) > CONNECTED_MIN_SECONDS


def is_zero_second(duration: str | Column = "duration_seconds") -> Column:
    return col(duration) == 0


def is_open_status(status: str | Column = "status") -> Column:
    """Open lead: a non-null status other than Converted and Lost."""
    s = col(status)
    return s.isNotNull() & ~s.isin(*CLOSED_STATUSES)


def count_if(cond: Column) -> Column:
    """Rows where cond is true, as bigint; 0 on empty input."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def temperature_risk_value(temperature: str | Column) -> Column:
    """Revenue at risk of one neglected lead, by its temperature."""
    t = col(temperature)
    w = F.when(t == "Hot", TEMPERATURE_RISK["Hot"]).when(t == "Warm", TEMPERATURE_RISK["Warm"])
    return js_int(F.lit(float(TICKET)) * w.otherwise(DEFAULT_TEMPERATURE_RISK))


def day_of(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def monday_of(d: str | Column) -> Column:
    """Monday of the ISO week holding the date, as a date."""
    c = col(d)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)
