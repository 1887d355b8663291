"""Conversions between local times and UTC timestamps.

All calculations use epoch seconds and an explicit zone, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from keelmark.conventions import AS_OF_CLOSE, MarketClose

_SECONDS_PER_DAY = 86_400

# No zone in the IANA database has two offset transitions within this many days.
_CONSTANT_OFFSET_DAYS = 6

# Binary search steps, in seconds. Their sum exceeds the largest offset transition on record (a full day).
_SEARCH_STEPS = tuple(2**power for power in range(16, -1, -1))


def _wall_clock(day: str, minute: str | int) -> str:
    return f"(unix_date({day}) * {_SECONDS_PER_DAY}L + ({minute}) * 60)"


def _to_utc_seconds(wall_clock: str, zone: str) -> str:
    """Convert using Spark's rules: ambiguous times use the earlier instant; nonexistent times advance by the gap."""
    return f"unix_seconds(to_utc_timestamp(timestamp_seconds({wall_clock}), {zone}))"


def _to_local_seconds(utc_seconds: str, zone: str) -> str:
    return f"unix_seconds(from_utc_timestamp(timestamp_seconds({utc_seconds}), {zone}))"


def _offset_at(utc_seconds: str, zone: str) -> str:
    return f"({_to_local_seconds(utc_seconds, zone)} - ({utc_seconds}))"


def _to_utc_with_later_offset(wall_clock: str, zone: str, days: int) -> str:
    """Convert to UTC using the offset in effect ``days`` later. The result is later if clocks go back by then."""
    return f"({_to_utc_seconds(f'{wall_clock} + {days * _SECONDS_PER_DAY}', zone)} - {days * _SECONDS_PER_DAY})"


def _is_nonexistent_sql(wall_clock: str, zone: str) -> str:
    return (
        f"{_to_local_seconds(_to_utc_seconds(wall_clock, zone), zone)} <> {wall_clock}"
    )


def _is_ambiguous_sql(wall_clock: str, zone: str) -> str:
    later_utc = _to_utc_with_later_offset(wall_clock, zone, 1)
    return f"{later_utc} > {_to_utc_seconds(wall_clock, zone)} AND {_to_local_seconds(later_utc, zone)} = {wall_clock}"


def is_nonexistent_time(day: str, minute: str, zone: str) -> Column:
    """Return whether ``minute`` on ``day`` is skipped by an offset transition in ``zone``."""
    return expr(_is_nonexistent_sql(_wall_clock(day, minute), zone))


def is_ambiguous_time(day: str, minute: str, zone: str) -> Column:
    """Return whether ``minute`` occurs twice on ``day`` in ``zone``."""
    return expr(_is_ambiguous_sql(_wall_clock(day, minute), zone))


def constant_utc_offset(days: str, minute: str, zone: str) -> Column:
    """Return the UTC offset, in seconds, shared by all dates in the array ``days`` at ``minute``.

    Null if the offset changes between or just after the dates, or if they are too sparse to be worth checking.
    Time zone lookups are the most expensive step of a load; this needs one per six days instead of several per date.
    """
    first_day = f"array_min({days})"
    span = f"datediff(array_max({days}), array_min({days}))"
    start = _wall_clock(first_day, minute)
    stride = _CONSTANT_OFFSET_DAYS * _SECONDS_PER_DAY
    sample_times = f"sequence({start} + {stride}, {start} + {span} * {_SECONDS_PER_DAY}L + {stride}, {stride})"
    offset = f"(wall - {_to_utc_seconds('wall', zone)})"
    common_offset = f"aggregate({sample_times}, {start} - {_to_utc_seconds(start, zone)}, (held, wall) -> IF(held = {offset}, held, NULL))"
    return expr(
        f"IF({span} <= {_CONSTANT_OFFSET_DAYS} * size({days}), int({common_offset}), NULL)"
    )


def timestamp_at_offset(day: str, minute: str, offset: str) -> Column:
    """Convert a local time to a timestamp using a known UTC offset in seconds."""
    return expr(f"timestamp_seconds({_wall_clock(day, minute)} - {offset})")


def any_ambiguous_time(days: str, minute: str, zone: str) -> Column:
    """Return whether ``is_ambiguous_time`` is true for any date in the array ``days``.

    Dates are grouped into blocks and checked individually only in blocks where clocks go back.
    """
    block_of_day = f"date_sub(day, pmod(unix_date(day), {_CONSTANT_OFFSET_DAYS}))"
    start = _wall_clock("block", minute)
    return expr(f"""
        exists(array_distinct(transform({days}, day -> {block_of_day})), block ->
            {_to_utc_with_later_offset(start, zone, _CONSTANT_OFFSET_DAYS)} > {_to_utc_seconds(start, zone)}
            AND exists({days}, day -> {block_of_day} = block AND {_is_ambiguous_sql(_wall_clock("day", minute), zone)}))
    """)


def earliest_timestamp(day: str, minute: str, zone: str) -> Column:
    """Return the earliest timestamp at which local time in ``zone`` reaches ``minute`` on ``day``.

    A nonexistent 02:30 resolves to 03:00, the transition itself, found by binary searching backwards for the
    first second with the new offset. This works for transitions of any size and at any time of day.
    """
    wall_clock = _wall_clock(day, minute)
    utc_seconds = _to_utc_seconds(wall_clock, zone)
    end_of_gap = f"""aggregate(array{_SEARCH_STEPS}, {utc_seconds}, (found, step) ->
        IF({_offset_at("found - step", zone)} = {_offset_at("found", zone)}, found - step, found))"""
    return expr(
        f"timestamp_seconds(IF({_is_nonexistent_sql(wall_clock, zone)}, {end_of_gap}, {utc_seconds}))"
    )


def unambiguous_timestamp(day: str, minute: str, zone: str) -> Column:
    """Return ``earliest_timestamp``, or null rather than a guess if the local time is ambiguous."""
    return when(
        ~is_ambiguous_time(day, minute, zone), earliest_timestamp(day, minute, zone)
    )


def _close_timestamp_sql(day: str, close: MarketClose) -> str:
    return f"to_utc_timestamp(timestamp_seconds({_wall_clock(day, close.minute)}), '{close.zone}')"


def close_timestamp(day: str, close: MarketClose) -> Column:
    """Return the timestamp of a market close. Closes are in the afternoon, when offset transitions never occur."""
    return expr(_close_timestamp_sql(day, close))


def as_of_timestamp(day: str) -> Column:
    """Return the as-of timestamp used to price a row dated ``day``."""
    return close_timestamp(day, AS_OF_CLOSE)


def fx_available_at(day: str) -> Column:
    """Return the next day's as-of timestamp, since an FX bar's date may mark the start or end of its session."""
    return as_of_timestamp(f"date_add({day}, 1)")


def utc_date_sql(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def utc_date(timestamp: str) -> Column:
    return expr(utc_date_sql(timestamp))


def first_as_of_date(timestamp: str) -> Column:
    """Return the first date whose as-of timestamp is at or after ``timestamp``."""
    day = utc_date_sql(f"from_utc_timestamp({timestamp}, '{AS_OF_CLOSE.zone}')")
    return expr(
        f"date_add({day}, int({timestamp} > {_close_timestamp_sql(day, AS_OF_CLOSE)}))"
    )
