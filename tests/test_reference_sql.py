"""Each job against its DuckDB reference query over the same input tables."""

from __future__ import annotations

import pytest

from ridgeline.plans import demographics as dem
from ridgeline.plans import fares
from ridgeline.plans import trips

from compare import assert_same_rows

CASES = [
    (trips.trips_scan_job, trips.TRIPS_SCAN_SQL),
    (trips.trip_duration_report_job, trips.TRIP_DURATION_SQL),
    (trips.busiest_taxi_job, trips.BUSIEST_TAXI_SQL),
    (trips.distinct_taxis_job, trips.DISTINCT_TAXIS_SQL),
    (trips.trip_segments_job, trips.TRIP_SEGMENTS_SQL),
    (trips.trip_segment_split_job, trips.TRIP_SEGMENT_SPLIT_SQL),
    (trips.segment_trip_counts_job, trips.SEGMENT_TRIP_COUNTS_SQL),
    (trips.segment_distinct_taxis_job, trips.SEGMENT_DISTINCT_TAXIS_SQL),
    (trips.segment_duration_report_job, trips.SEGMENT_DURATION_SQL),
    (trips.busiest_taxi_by_segment_job, trips.BUSIEST_TAXI_BY_SEGMENT_SQL),
    (trips.driver_shifts_job, trips.DRIVER_SHIFTS_SQL),
    (trips.taxi_daily_activity_job, trips.TAXI_DAILY_ACTIVITY_SQL),
    (fares.fares_scan_job, fares.FARES_SCAN_SQL),
    (fares.fare_cleaning_job, fares.FARE_CLEANING_SQL),
    (fares.fare_grid_cells_job, fares.FARE_GRID_CELLS_SQL),
    (fares.hourly_cell_totals_job, fares.HOURLY_CELL_TOTALS_SQL),
    (fares.hourly_hotspot_report_job, fares.HOURLY_HOTSPOT_SQL),
    (fares.frequent_routes_job, fares.FREQUENT_ROUTES_SQL),
    (fares.profitable_cells_job, fares.PROFITABLE_CELLS_SQL),
    (fares.significant_hotspots_job, fares.SIGNIFICANT_HOTSPOTS_SQL),
    (fares.fare_payment_mix_job, fares.FARE_PAYMENT_MIX_SQL),
    (fares.tip_share_by_cell_job, fares.TIP_SHARE_BY_CELL_SQL),
    (dem.unisex_names_job, dem.UNISEX_NAMES_SQL),
    (dem.names_scan_job, dem.NAMES_SCAN_SQL),
    (dem.births_by_year_job, dem.BIRTHS_BY_YEAR_SQL),
    (dem.births_total_job, dem.BIRTHS_TOTAL_SQL),
    (dem.distinct_names_job, dem.DISTINCT_NAMES_SQL),
    (dem.rarest_female_name_job, dem.RAREST_FEMALE_NAME_SQL),
    (dem.top_male_names_job, dem.TOP_MALE_NAMES_SQL),
    (dem.top_state_job, dem.TOP_STATE_SQL),
    (dem.name_share_by_year_job, dem.NAME_SHARE_BY_YEAR_SQL),
    (dem.deaths_scan_job, dem.DEATHS_SCAN_SQL),
    (dem.deaths_in_month_job, dem.DEATHS_IN_MONTH_SQL),
    (dem.autopsy_count_job, dem.AUTOPSY_COUNT_SQL),
    (dem.accident_count_job, dem.ACCIDENT_COUNT_SQL),
    (dem.cohort_deaths_by_month_job, dem.COHORT_DEATHS_BY_MONTH_SQL),
    (dem.distinct_ages_job, dem.DISTINCT_AGES_SQL),
    (dem.distinct_weekdays_job, dem.DISTINCT_WEEKDAYS_SQL),
    (dem.peak_death_weekday_job, dem.PEAK_DEATH_WEEKDAY_SQL),
    (dem.married_share_by_month_job, dem.MARRIED_SHARE_BY_MONTH_SQL),
    (dem.cohort_monthly_profile_job, dem.COHORT_MONTHLY_PROFILE_SQL),
    (dem.leading_death_causes_job, dem.LEADING_DEATH_CAUSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
