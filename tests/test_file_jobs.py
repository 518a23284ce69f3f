"""File-based jobs (corpus, station logs, pollution lines) against reference SQL."""

from __future__ import annotations

import pytest

from ridgeline.plans import files

from compare import assert_same_rows

CASES = [
    (files.corpus_scan_job, files.CORPUS_SCAN_SQL),
    (files.corpus_counts_job, files.CORPUS_COUNTS_SQL),
    (files.corpus_merge_job, files.CORPUS_MERGE_SQL),
    (files.sensor_scan_job, files.SENSOR_SCAN_SQL),
    (files.pollution_scan_job, files.POLLUTION_SCAN_SQL),
    (files.sensor_merge_sorted_job, files.SENSOR_MERGE_SORTED_SQL),
    (files.pollution_merge_sorted_job, files.POLLUTION_MERGE_SORTED_SQL),
    (files.sensor_pair_means_job, files.SENSOR_PAIR_MEANS_SQL),
    (files.station_daily_profile_job, files.STATION_DAILY_PROFILE_SQL),
    (files.pollution_daily_profile_job, files.POLLUTION_DAILY_PROFILE_SQL),
    (files.pollution_station_alerts_job, files.POLLUTION_STATION_ALERTS_SQL),
    (files.corpus_word_counts_job, files.CORPUS_WORD_COUNTS_SQL),
    (files.corpus_collocations_job, files.CORPUS_COLLOCATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_file_job_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_file_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
