from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from keelmark.frames import with_columns, create_local_dataframe
from keelmark.functions import clock
from tests.compare import collect_records, values
from tests.odd_market import get_anchor_time, days

# Covers UTC offset changes of 30 minutes, two hours and a full day, with transitions at 00:00, 00:01 and 02:45.
ZONE_YEARS = [
    ("America/New_York", 2025),
    ("Europe/Amsterdam", 2024),
    ("Asia/Singapore", 2024),
    ("Australia/Lord_Howe", 2024),
    ("Antarctica/Troll", 2024),
    ("Pacific/Apia", 2011),
    ("Pacific/Chatham", 2024),
    ("America/Santiago", 2023),
    ("America/St_Johns", 2010),
    ("Africa/Casablanca", 2023),
]
MINUTES = (0, 30, 90, 105, 120, 135, 150, 180, 990, 1439)


def find_matching_instants(day: date, minute: int, zone: str) -> list[datetime]:
    """Return all UTC instants that map to the given local time in the time zone."""
    local_time = datetime.combine(day, time()) + timedelta(minutes=minute)
    candidates = {
        local_time.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(UTC)
        for fold in (0, 1)
    }
    return sorted(
        ts
        for ts in candidates
        if ts.astimezone(ZoneInfo(zone)).replace(tzinfo=None) == local_time
    )


def find_first_valid_instant(day: date, minute: int, zone: str) -> datetime:
    return next(
        matches[0]
        for offset in range(1441)
        if (matches := find_matching_instants(day, minute + offset, zone))
    )


def test_local_time_conversion_matches_zoneinfo_all_year(spark):
    rows = [
        (d, m, zone)
        for zone, year in ZONE_YEARS
        for d in days(date(year, 1, 1), date(year, 12, 31))
        for m in MINUTES
    ]
    local_time_cols = ("day", "minute", "zone")
    result_df = with_columns(
        create_local_dataframe(
            spark, rows, "day date, minute int, zone string"
        ).repartition(4),
        skipped=clock.is_nonexistent_time(*local_time_cols),
        repeated=clock.is_ambiguous_time(*local_time_cols),
        instant=clock.unambiguous_timestamp(*local_time_cols),
    )
    for row in collect_records(result_df):
        local_time = row["day"], row["minute"], row["zone"]
        match_count = len(find_matching_instants(*local_time))
        assert (row["skipped"], row["repeated"]) == (
            match_count == 0,
            match_count == 2,
        ), row
        assert row["instant"] == (
            None if match_count == 2 else find_first_valid_instant(*local_time)
        ), row


def test_date_array_fast_paths_match_per_date_conversion(spark):
    rows = [
        ([start + timedelta(offset) for offset in offsets], minute, zone)
        for zone, year in ZONE_YEARS
        for start in days(date(year, 1, 1), date(year, 12, 31))
        for offsets in ([0], [9, 2, 0], [0, 6], [0, 200])
        for minute in (105, 150, 1439)
    ]
    local_time_cols = ("dates", "minute", "zone")
    result_df = with_columns(
        create_local_dataframe(
            spark, rows, "dates array<date>, minute int, zone string"
        ).repartition(4),
        repeated=clock.any_ambiguous_time(*local_time_cols),
        offset=clock.constant_utc_offset(*local_time_cols),
    )
    records = collect_records(result_df)
    assert sum(row["offset"] is not None for row in records) > len(records) / 2
    for row in records:
        instants = {
            day: find_matching_instants(day, row["minute"], row["zone"])
            for day in row["dates"]
        }
        assert row["repeated"] == any(
            len(matches) == 2 for matches in instants.values()
        ), row
        if row["offset"] is not None:
            shift = timedelta(minutes=row["minute"], seconds=-row["offset"])
            assert instants == {
                day: [datetime.combine(day, time(), UTC) + shift] for day in instants
            }, row


def test_as_of_timestamp_and_fx_availability_follow_new_york_dst(spark):
    dates_df = create_local_dataframe(
        spark,
        [(date(2025, 3, 8),), (date(2025, 6, 10),), (date(2026, 1, 15),)],
        "day date",
    )
    result_df = with_columns(
        dates_df,
        anchor=clock.as_of_timestamp("day"),
        available=clock.fx_available_at("day"),
    )
    assert values(result_df, "anchor", "available") == [
        (datetime(2025, 3, 8, 22, tzinfo=UTC), datetime(2025, 3, 9, 21, tzinfo=UTC)),
        (datetime(2025, 6, 10, 21, tzinfo=UTC), datetime(2025, 6, 11, 21, tzinfo=UTC)),
        (datetime(2026, 1, 15, 22, tzinfo=UTC), datetime(2026, 1, 16, 22, tzinfo=UTC)),
    ]


def test_as_of_cutoff_is_inclusive(spark):
    day = date(2024, 11, 2)
    instants = [
        (get_anchor_time(day) + shift,)
        for shift in (timedelta(0), timedelta(microseconds=1), timedelta(hours=5))
    ]
    result_df = with_columns(
        create_local_dataframe(spark, instants, "at timestamp"),
        first=clock.first_as_of_date("at"),
        utc=clock.utc_date("at"),
    )
    next_day = day + timedelta(1)
    assert values(result_df, "first", "utc") == [
        (day, day),
        (next_day, day),
        (next_day, next_day),
    ]
