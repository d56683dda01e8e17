"""Time differences on wall-clock timestamps, the same in every session time zone.

Differences are taken in whole microseconds and rounded once, in integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_MINUTE = 60_000_000
US_PER_HOUR = 3_600_000_000


def elapsed_us(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when reversed)."""
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


# Stands for a missing time where times are whole numbers; later than any time.
NO_TIME_US = 2**63 - 1


def epoch_us(ts: Column) -> Column:
    """``ts`` as microseconds since 1970, ``NO_TIME_US`` when missing.

    Python steps get times this way: pandas timestamps end in the year 2262.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.coalesce(elapsed_us(epoch, ts), F.lit(NO_TIME_US))


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double, microsecond exact."""
    return elapsed_us(start, end) / F.lit(float(US_PER_MINUTE))


def minute_of(ts: Column) -> Column:
    """Number of the clock minute that ``ts`` lies in."""
    return F.when(ts.isNotNull(), _floor_div(epoch_us(ts), US_PER_MINUTE))


def _floor_div(value: Column, unit: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(unit)), F.lit(unit))


def duration_minutes(departure: Column, arrival: Column) -> Column:
    """Flight duration in whole minutes, halves rounded away from zero."""
    us = elapsed_us(departure, arrival)
    whole = F.call_function("div", F.abs(us) + F.lit(US_PER_MINUTE // 2), F.lit(US_PER_MINUTE))
    return F.when(us < 0, -whole).otherwise(whole).cast("int")


def whole_hours_half_even(total_us: Column) -> Column:
    """Microseconds as whole hours, rounded once with halves to even."""
    us = total_us.cast("bigint")
    below = _floor_div(us, US_PER_HOUR)
    twice = 2 * F.pmod(us, F.lit(US_PER_HOUR))
    up = (twice > US_PER_HOUR) | ((twice == US_PER_HOUR) & (F.pmod(below, F.lit(2)) == 1))
    return below + F.when(up, 1).otherwise(0)
