"""Inputs at the edge of what the jobs accept. All lines and texts are made up for the tests."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from ridgeline.functions.text import decode_xml_entities
from ridgeline.plans import files, trips
from ridgeline.session import read_table, shared_dir


def lines_of(spark, *lines):
    return spark.createDataFrame([("f", i, x, None) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string, received_at timestamp")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("&#xFFFFFFFFFFFFFFFFFFFFFFFF; &#99999999999999999999999;", None),
        (" &amp;lt; &#x000000e9;&#0233;", " &lt; éé"),
        ("&nbsp;&#0;&#xD800;&#x41", None),
        ("", None),
    ],
)
def test_entities_are_decoded_once(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string").select(decode_xml_entities(F.col("text")).alias("text"))
    assert df.first()["text"] == (text if expected is None else expected)


@pytest.mark.parametrize("kept", ["passenger_count = 1", "false"])
def test_six_outputs_whatever_the_trips(spark, tables_dir, tmp_path, kept):
    read_table(spark, tables_dir, "trip_data").where(kept).write.parquet(str(tmp_path / "trip_data.parquet"))
    for job, folder in ((trips.trip_segment_split_job, "trip_segment_split"), (trips.segment_duration_report_job, "segment_duration_report")):
        before = set(glob.glob(f"{shared_dir(spark)}/outputs/{folder}-*"))
        found = job(spark, str(tmp_path)).count()
        new = set(glob.glob(f"{shared_dir(spark)}/outputs/{folder}-*")) - before
        assert len(glob.glob(f"{new.pop()}/segment=*")) == 6
        assert (found > 0) == (kept != "false")


@pytest.mark.parametrize("job, column", [("sensor_merge_sorted", "line_out"), ("pollution_merge_sorted", "line_out"), ("corpus_merge", "line")])
def test_merged_text_is_in_order_across_files(spark, tables_dir, job, column):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        before = set(glob.glob(f"{shared_dir(spark)}/outputs/{job}-*"))
        rows = getattr(files, f"{job}_job")(spark, tables_dir).orderBy("position").select(column).collect()
        out = (set(glob.glob(f"{shared_dir(spark)}/outputs/{job}-*")) - before).pop()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(f"{out}/merged/part-*") if job == "corpus_merge" else glob.glob(f"{out}/part-*"))
    assert len(parts) >= 4
    text = b"".join(open(p, "rb").read() for p in parts).decode("latin-1" if job == "corpus_merge" else "utf-8")
    assert text.removesuffix("\n").split("\n") == [r[0] for r in rows]


def test_ozone_alerts_across_chunks(spark, monkeypatch):
    from ridgeline.operators import sensors

    monkeypatch.setattr(sensors, "CHUNK", 4)
    # made-up ozone values of two stations, one reading a minute
    values = {"1,1": [181, 190, 180, 200, 200, 200, 10, 181, 181], "1,2": [200, 181, 181, 181, 0, 200, 200] + [300] * 12}
    rows = [(key, i, v) for key, series in values.items() for i, v in enumerate(series)] + [("1,1", 4, 5), ("1,2", None, 999)]
    readings = spark.createDataFrame(rows, "station_key string, minute int, ozone int").selectExpr("*", "timestamp_seconds(60 * minute) AS event_ts")
    got = sorted((r["station_key"], r["m"], r["ozone"]) for r in sensors.ozone_alerts(readings).selectExpr("*", "unix_seconds(event_ts) / 60 AS m").collect())
    assert got == [("1,1", i, 200) for i in (3, 4, 5)] + [("1,2", i, values["1,2"][i]) for i in (*range(4), *range(5, 19))]


def test_words_and_their_neighbors(spark):
    from ridgeline.operators.words import collocations, word_counts

    lines = spark.createDataFrame([("a", "New York, new york"), ("a", ""), ("b", "York's new"), ("b", None)], "path string, line string")
    assert sorted(map(tuple, word_counts(lines).collect())) == [("new", 3, 2), ("s", 1, 1), ("york", 3, 2)]
    assert [(r["rank"], r["first_word"], r["second_word"], r["n"]) for r in collocations(lines).collect()] == [(1, "new", "york", 2), (2, "s", "new", 1), (3, "york", "s", 1), (4, "york", "new", 1)]
    assert collocations(lines.limit(0)).count() == 0
