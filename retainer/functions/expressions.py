"""Column expressions shared by the reports.

Percentages and means are computed in exact integer arithmetic and rounded
half up to two places, the way a SQL ``round(n * 100.0 / d, 2)`` over
numerics does. Doubles would round ``23 / 160 * 100`` to 14.37 instead of
14.38, and ``avg`` of a whole-number decimal rounds twice.

Lifetimes count complete 24-hour periods between two wall-clock timestamps.
Subtracting two ``timestamp_ntz`` values gives a day-time interval with no
time zone involved, and its DAY field is exactly that count (truncated toward
zero), so a last activity 23:59:59.999999 after the first is day 0 even across
a date or month boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DECIMAL = "decimal(10,2)"

# Retention horizons, in days, of the rolling-retention reports.
DEFAULT_HORIZONS: tuple[int, ...] = (0, 1, 3, 7, 14, 30, 60)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(numerator: Column | str, denominator: Column | str, scale: int = 100) -> Column:
    """``scale * n / d`` rounded half up to two places, as ``decimal(10,2)``.

    Exact for ``n >= 0`` and ``d > 0`` (integral columns); null when ``d`` is 0
    or null. Computes ``floor((200*scale*n + d) / (2*d))`` hundredths with
    integer division over 38-digit decimals, so no intermediate value is
    rounded and large sums (microseconds) cannot overflow.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    hundredths = F.call_function("div", n * (200 * scale) + d, d * 2)
    value = (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(REPORT_DECIMAL)
    return F.when(d > 0, value)


def pct(n: Column | str, d: Column | str) -> Column:
    """Percentage ``100 * n / d``, rounded half up to two places."""
    return ratio_half_up(n, d, 100)


def mean2(total: Column | str, count: Column | str) -> Column:
    """Mean ``total / count`` of integral values, rounded half up to two places."""
    return ratio_half_up(total, count, 1)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("long")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (both ``timestamp_ntz``), zone-free."""
    interval = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), interval).cast("long") * 86_400_000_000
        + F.extract(F.lit("HOUR"), interval).cast("long") * 3_600_000_000
        + F.extract(F.lit("MINUTE"), interval).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), interval) * 1_000_000).cast("long")
    )


def month_label(ts: Column | str) -> Column:
    """Calendar month of a wall-clock timestamp as ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_index(ts: Column | str) -> Column:
    """Months since year 0 (``12 * year + month - 1``), for month offsets."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def plus_hours(ts: Column | str, hours: int) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))


def week_start(ts: Column | str) -> Column:
    """Date of the Monday on or before the timestamp's date."""
    d = _col(ts).cast("date")
    return F.date_sub(d, F.weekday(d))


def flag(predicate: Column) -> Column:
    """1 where ``predicate`` holds, else 0 (null counts as 0)."""
    return F.when(predicate, 1).otherwise(0)


def trimmed(text: Column | str) -> Column:
    """``text`` without white space at its ends; every Unicode blank counts."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def is_blank(text: Column | str) -> Column:
    """True for null texts and texts of white space only."""
    return F.coalesce(~_col(text).rlike(r"(?U)\S"), F.lit(True))
