"""The files the jobs write: layout, order and format."""

from __future__ import annotations

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import demographics, fares, files, ratings, trips
from ridgeline.session import shared_dir
from ridgeline.sources.sinks import write_small_folders


def _latest_output(spark, job: str) -> str:
    folders = glob.glob(os.path.join(shared_dir(spark), "outputs", f"{job}-*"))
    return max(folders, key=os.path.getmtime)


def _part_lines(folder: str, encoding: str = "utf-8") -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, "rb") as f:
            data = f.read().decode(encoding)
        lines.extend(data.split("\n")[:-1] if data else [])
    return lines


def test_duration_report_is_sorted_tsv(spark, tables_dir):
    rows = trips.trip_duration_report_job(spark, tables_dir).collect()
    lines = _part_lines(_latest_output(spark, "trip_duration_report"))
    assert len(lines) == len(rows)
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys)
    assert all(len(line.split("\t")) == 4 for line in lines)


def test_segment_reports_one_folder_per_segment(spark, tables_dir):
    trips.segment_duration_report_job(spark, tables_dir).collect()
    out = _latest_output(spark, "segment_duration_report")
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "segment=*")))
    assert folders == [f"segment={s}" for s in range(6)]
    for folder in folders:
        keys = [line.split("\t")[0] for line in _part_lines(os.path.join(out, folder))]
        assert keys == sorted(keys)


def test_segment_split_six_outputs(spark, tables_dir):
    rows = trips.trip_segment_split_job(spark, tables_dir).count()
    out = _latest_output(spark, "trip_segment_split")
    assert len(glob.glob(os.path.join(out, "segment=*"))) == 6
    assert rows > 0


def test_hotspot_report_three_lines_per_hour(spark, tables_dir):
    hot = {r["hour"]: r for r in fares.hourly_hotspot_report_job(spark, tables_dir).collect()}
    out = _latest_output(spark, "hourly_hotspot_report")
    for hour, row in hot.items():
        lines = _part_lines(os.path.join(out, f"hour={hour}"))
        assert lines[0] == f"hour: {hour}"
        assert lines[1] == f"drives: {row['top_trips_cell']} {row['total_trips']}"
        assert re.fullmatch(r"amount: \S* \d+\.\d{2}", lines[2])


def test_corpus_merge_writes_latin1_in_path_order(spark, tables_dir):
    merged = files.corpus_merge_job(spark, tables_dir).orderBy("position").collect()
    out = _latest_output(spark, "corpus_merge")
    lines = _part_lines(os.path.join(out, "merged"), encoding="latin-1")
    assert lines == [r["line"] for r in merged]
    summary = _part_lines(os.path.join(out, "summary"))
    assert len(summary) == 1 and summary[0].endswith(f" lines={len(merged)}")


def test_sensor_merge_file_is_time_ordered(spark, tables_dir):
    merged = files.sensor_merge_sorted_job(spark, tables_dir).orderBy("position").collect()
    lines = _part_lines(_latest_output(spark, "sensor_merge_sorted"))
    assert lines == [r["line_out"] for r in merged]
    epochs = [int(line.split(",")[7]) for line in lines]
    assert epochs == sorted(epochs)


def test_sequence_file_round_trip(spark, tables_dir):
    means = files.sensor_pair_means_job(spark, tables_dir).collect()
    out = _latest_output(spark, "sensor_pairs")
    pairs = spark.sparkContext.sequenceFile(out).collect()
    assert len(pairs) == sum(r["n"] for r in means)


def test_triangle_file_lines(spark, tables_dir):
    triangle = {(r["item_a"], r["item_b"]): r["sim"] for r in ratings.content_similarity_matrix_job(spark, tables_dir).collect()}
    lines = _part_lines(_latest_output(spark, "content_similarity"))
    back = {}
    for line in lines:
        a, b, s = line.split(",")
        back[(int(a), int(b))] = float(s)
    assert back == triangle
    assert all(a < b for a, b in back)


def test_ranked_list_lines(spark, tables_dir):
    recs = ratings.user_based_recommendations_job(spark, tables_dir).collect()
    lines = _part_lines(_latest_output(spark, "user_based_recommendations"))
    users = sorted({r["user_id"] for r in recs})
    assert [int(line.split("\t")[0]) for line in lines] == users
    for line in lines:
        user, body = line.split("\t")
        assert body.startswith("[") and body.endswith(",]")
        items = [entry.split(":") for entry in body[1:-2].split(",")]
        mine = sorted((r for r in recs if r["user_id"] == int(user)), key=lambda r: r["rank"])
        assert [int(i) for i, _ in items] == [r["item_id"] for r in mine]
        assert [float(s) for _, s in items] == [r["score"] for r in mine]


def test_names_report_has_every_question(spark, tables_dir):
    report = demographics.names_report_job(spark, tables_dir)
    questions = {r["question"] for r in report.select("question").distinct().collect()}
    assert len(questions) == 7


def test_small_folders_hold_one_file_each_and_are_replaced(spark, tmp_path):
    # readings of a few stations, made up for the test
    rows = spark.range(3000).selectExpr("id div 3 * 10000 as slide", "id % 3 as station", "concat(id % 3, ',', id) as line")
    out = str(tmp_path / "slides")
    for _ in range(2):
        write_small_folders(rows, "slide", "station", F.col("line"), out)
    folders = os.listdir(out)
    assert len(folders) == 1000
    assert {len(os.listdir(os.path.join(out, folder))) for folder in folders} == {1}  # no checksum files either
    assert sorted(_part_lines(os.path.join(out, "slide=20000"))) == ["0,6", "1,7", "2,8"]
    assert spark.read.text(out).count() == 3000


@pytest.mark.parametrize("job, stored", [("content_similarity_matrix", 0), ("hybrid_similarity_matrix", 1), ("similarity_file_roundtrip", 0)])
def test_triangles_are_stored_once(spark, data_root, monkeypatch, job, stored):
    # the hybrid is made from the stored text similarities
    tables, store = [], ratings._checkpoint
    monkeypatch.setattr(ratings, "_checkpoint", lambda spark, df: tables.append(df.columns) or store(spark, df))
    rows = getattr(ratings, f"{job}_job")(spark, os.path.join(data_root, "sf0.001"))
    assert rows.columns == ["item_a", "item_b", "sim"] and rows.count() > 0
    assert sum("sim" in columns for columns in tables) == stored
    assert all(name.endswith(".txt") for name in rows.inputFiles())
