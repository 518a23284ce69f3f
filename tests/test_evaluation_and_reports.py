"""Laws of the hold-out evaluation and the whole-job reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import demographics as dem_ops
from ridgeline.plans import demographics as dem
from ridgeline.session import read_table
from ridgeline.sources.records import deaths_scan, names_scan


def _answers(df, question):
    return {r["key"]: r["value"] for r in df.filter(F.col("question") == question).collect()}


def test_names_report_answers_match_the_single_questions(spark, tables_dir):
    report = dem.names_report_job(spark, tables_dir)
    names = names_scan(read_table(spark, tables_dir, "name_records"))
    assert _answers(report, "births_total")[None] == str(dem_ops.births_total(names).collect()[0][0])
    per_year = {str(r["year"]): str(r["births"]) for r in dem_ops.births_by_year(names).collect()}
    assert _answers(report, "births_by_year") == per_year
    top = [r["name"] for r in dem_ops.top_male_names(names).collect()]
    assert set(_answers(report, "top_male_names")) == set(top)


def test_deaths_report_answers_match_the_single_questions(spark, tables_dir):
    report = dem.deaths_report_job(spark, tables_dir)
    deaths = deaths_scan(read_table(spark, tables_dir, "death_records"))
    assert _answers(report, "autopsies")[None] == str(dem_ops.autopsy_count(deaths).collect()[0][0])
    months = {str(r["month_of_death"]): str(r["n"]) for r in dem_ops.cohort_deaths_by_month(deaths).collect()}
    assert _answers(report, "cohort_deaths_by_month") == months
