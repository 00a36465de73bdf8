"""Shared column expressions.

Money is stored as DOUBLE. Sums of money go through an exact decimal so that a
total does not depend on how rows are split across tasks or in which order the
partial sums meet; the total is returned as DOUBLE. Conversions use
``try_cast`` and divisions are guarded, so one absurd value (NaN, infinite,
beyond 18 integer digits) does not fail a job in ANSI mode; :func:`money_total`
adds such values as DOUBLE. Rounding for reports goes through a decimal too, which rounds half away from zero on the decimal digits
rather than on the binary approximation.
"""

from __future__ import annotations

import datetime as _dt
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used for money arithmetic: 18 integer and 10 fractional digits.
MONEY_DECIMAL = "decimal(28,10)"
# Decimal used to round a DOUBLE ratio to two places.
ROUNDING_DECIMAL = "decimal(38,10)"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A DOUBLE amount as an exact decimal; NULL, NaN, infinite or out-of-range values become NULL."""
    return _col(c).try_cast(MONEY_DECIMAL)


def money_total(amount: Column | str, *less: Column | str) -> Column:
    """Sum over all rows of ``amount`` minus ``less``, as DOUBLE.

    Rows with a NULL operand are skipped; an empty sum is NULL. Amounts are added
    as exact decimals, so the total does not depend on the order of rows. What no
    decimal holds (NaN, infinite, beyond 18 integer digits) is added as DOUBLE.
    """
    return money_sum(*money_parts(amount, *less))


def money_parts(amount: Column | str, *less: Column | str) -> tuple[Column, Column]:
    """The two sums of :func:`money_total`, for totals taken in several steps: exact amounts, and what no decimal holds.

    Later steps add up each part with ``sum``; :func:`money_sum` joins them.
    """
    exact = reduce(operator.sub, [money(c) for c in (amount, *less)])
    plain = reduce(operator.sub, [_col(c) for c in (amount, *less)])
    return F.sum(exact), F.sum(F.when(exact.isNull(), plain))


def money_step(name: str, amount: Column | str, *less: Column | str) -> list[Column]:
    """Both parts of a total as the columns ``name`` and ``name_rest``, for :func:`money_steps` to add up."""
    exact, rest = money_parts(amount, *less)
    return [exact.alias(name), rest.alias(f"{name}_rest")]


def money_steps(name: str) -> Column:
    """Total of the columns that :func:`money_step` made in an earlier aggregation."""
    return money_sum(F.sum(name), F.sum(f"{name}_rest"))


def money_sum(exact: Column | str, rest: Column | str) -> Column:
    """The total of both parts as DOUBLE; NULL if there were no amounts."""
    total, rest = _col(exact).cast("double"), _col(rest)
    return F.coalesce(total + rest, total, rest)


def r2(c: Column | str) -> Column:
    """Round a DOUBLE to two places, half away from zero; NaN, infinite and very large values stay as they are."""
    return F.coalesce(F.round(_col(c).try_cast(ROUNDING_DECIMAL), 2).cast("double"), _col(c).cast("double"))


def r2_exact(c: Column | str) -> Column:
    """Round an exact decimal (for example a money sum) to two places, as DOUBLE."""
    return F.round(_col(c), 2).cast("double")


def pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole in DOUBLE arithmetic; NULL when whole is 0 or NULL."""
    part_d = _col(part).cast("double")
    whole_d = _col(whole).cast("double")
    return F.when(whole_d != 0, F.lit(100.0) * part_d / whole_d)


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, rounded down, as INT."""
    d = _micros_between(start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((d - F.pmod(d, day)) / day).cast("long").cast("int")


def trunc_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero, as LONG."""
    d = _micros_between(start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((d - d % day) / day).cast("long")


def as_timestamp(value: str | _dt.datetime | _dt.date) -> Column:
    """A literal TIMESTAMP_NTZ for a job's as-of time."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.to_timestamp_ntz(F.lit(text))


def month_label(years: Column | str, months: Column | str) -> Column:
    """'MM-yyyy' for a year and month; NULL if either is NULL."""
    return F.when(
        _col(years).isNotNull() & _col(months).isNotNull(),
        F.concat(F.lpad(_col(months).cast("string"), 2, "0"), F.lit("-"), F.lpad(_col(years).cast("string"), 4, "0")),
    )


def money_text(c: Column | str) -> Column:
    """An amount with exactly two decimals, '.' separator and no grouping; 'n/a' for NULL."""
    return F.coalesce(F.round(_col(c).try_cast(ROUNDING_DECIMAL), 2).cast("decimal(38,2)").cast("string"), F.lit("n/a"))


def reminder_every_days(due_in: Column | str) -> Column:
    """Days between payment reminders, shorter as the due date nears."""
    d = _col(due_in)
    return (
        F.when(d >= 60, F.lit(14))
        .when(d >= 14, F.lit(7))
        .when(d >= 7, F.lit(3))
        .otherwise(F.lit(1))
        .cast("int")
    )
