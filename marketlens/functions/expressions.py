"""Column expressions shared by every operator.

They keep work inside the JVM (no Python UDFs) and pin down the few places
where the obvious Spark function gives a different answer than the reports
need: strict time parsing, rounding half away from zero, floored and
calendar day differences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout for time text in the raw exports.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

DELIVERED = "delivered"
SECONDS_PER_DAY = 86400


def parse_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``.

    Anything else (empty, ``n/a``, impossible dates, other layouts) becomes
    NULL without raising, even under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def bad_time(c: Column | str) -> Column:
    """True where the text is present but does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & parse_time(c).isNull()


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, floored (−6 h gives −1)."""
    secs = F.timestamp_diff("SECOND", _c(start), _c(end))
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("bigint")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end`` (23:00 to 01:00 is 1)."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def cents(money: Column | str) -> Column:
    """Exact integer cents of a two-place decimal amount."""
    return F.round(_c(money) * F.lit(100)).cast("bigint")


def ratio_half_up(num: Column, den: Column, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero, computed exactly.

    ``num`` and ``den`` must be integral; ``den`` of 0 or NULL gives NULL.
    Integer arithmetic avoids the double rounding of decimal division and the
    binary error of doubles.
    """
    scale = 10 ** digits
    a = num.cast("decimal(38,0)") * F.lit(scale)
    b = den.cast("decimal(38,0)")
    q = _int_div(F.abs(a) * 2 + b, b * 2)
    value = F.signum(a) * q / F.lit(scale)
    return F.when(b > 0, value.cast("double"))


def money_ratio(total_cents: Column, count: Column) -> Column:
    """Mean amount from a cent total and a count, to the cent, half away from zero."""
    return ratio_half_up(total_cents, count, 0) / F.lit(100.0)


def pct_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return ratio_half_up(part.cast("decimal(38,0)") * F.lit(100), whole, digits)


def money_out(total: Column) -> Column:
    """Decimal money to the output type, already exact to the cent."""
    return F.round(total, 2).cast("double")


def round2(x: Column) -> Column:
    """Round a double to two places, half away from zero."""
    return F.round(x, 2).cast("double")


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero: (−3 + −4) / 2 gives −3."""
    q = _int_div(F.abs(total).cast("decimal(38,0)"), count.cast("decimal(38,0)"))
    return F.when(count > 0, (F.signum(total) * q).cast("bigint"))


def erfc(x: Column) -> Column:
    """Complementary error function for ``x >= 0`` (Abramowitz and Stegun 7.1.26)."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    poly = t * (F.lit(0.254829592) + t * (F.lit(-0.284496736) + t * (
        F.lit(1.421413741) + t * (F.lit(-1.453152027) + t * F.lit(1.061405429)))))
    return poly * F.exp(-x * x)


def _int_div(n: Column, d: Column) -> Column:
    """Exact floor division of non-negative integral decimals.

    Decimal division keeps only six places, which can round a quotient just
    below an integer up to it; subtracting the remainder first makes the
    division exact.
    """
    return ((n - n % d) / d).cast("decimal(38,0)")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
