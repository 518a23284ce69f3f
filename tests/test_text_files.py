"""Readers of raw text files: what they keep, drop and fail at."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from ridgeline.sources.text_files import read_fare_files, read_item_files, read_trip_files

TRIP = "taxi1,driver1,CMT,1,N,2013-01-01 15:11:48,2013-01-01 15:18:10,4,382,1.0,-73.978165,40.757977,-73.989838,40.751171"
FARE = "taxi1,driver1,2013-01-01 15:11:48,2013-01-01 15:18:10,382,1.0,-73.97,40.75,-73.98,40.75,CSH,6.5,0.0,0.5,0.0,0.0,7.0"


def written(path, **files):
    for name, text in files.items():
        (path / name).write_bytes(text.encode())
    return str(path)


def test_trip_lines(spark, tmp_path):
    folder = written(tmp_path, a=f"medallion,x\n{TRIP}\nmedallion,again\n{TRIP}\n", b=TRIP.replace("taxi1", "").replace("driver1", "") + ",more\n")
    rows = sorted(map(tuple, read_trip_files(spark, folder).collect()), key=str)
    assert len(rows) == 3 and rows[1] == rows[2]
    assert rows[0][:2] == ("", None) and rows[1][:5] == ("taxi1", "driver1", "CMT", 1, "N")
    assert rows[1][7:] == (4, 382, 1.0, -73.978165, 40.757977, -73.989838, 40.751171)


@pytest.mark.parametrize("bad", ["", "taxi1,driver1", TRIP.replace(",382,", ",six,"), TRIP.replace("40.751171", "")])
def test_one_bad_trip_line_fails_the_job(spark, tmp_path, bad):
    with pytest.raises(PySparkException, match="malformed trip line"):
        read_trip_files(spark, written(tmp_path, a=f"{TRIP}\n{bad}\n{TRIP}\n")).select("medallion").collect()


def test_bad_fare_lines_are_dropped(spark, tmp_path):
    bad = [FARE + ",", FARE[:-4], FARE.replace("15:11", "24:11"), FARE.replace("2013-01-01 15:11", "2013-02-30 15:11"), FARE.replace("7.0", "x"), ""]
    good = [FARE, FARE, FARE.replace("taxi1", ""), FARE.replace("7.0", "-7").replace("CSH", "")]
    rows = read_fare_files(spark, written(tmp_path, a="medallion,hack_license\n" + "\n".join(bad + good))).collect()
    assert sorted((r["medallion"], r["payment_type"] or "", r["total_amount"]) for r in rows) == [("", "CSH", 7.0), ("taxi1", "", -7.0), ("taxi1", "CSH", 7.0), ("taxi1", "CSH", 7.0)]


def test_item_records(spark, tmp_path):
    folder = written(tmp_path, a="1:\nold\n\n2:\n<p>A \n \n12:\nend\n\n3:\n\n", b="1:\nnew &amp; \nlast\n\n4:\nno empty line")
    assert dict(map(tuple, read_item_files(spark, folder).collect())) == {1: "new &amp; last", 2: "<p>A  12:end", 3: "", 4: "no empty line"}


def test_item_records_across_parts_of_a_file(spark, tmp_path):
    texts = {i: "".join(f"line {i} {j} " for j in range(i % 40)) for i in range(500)}
    old = "".join(f"{i}:\nold\n\n" for i in texts)
    new = "".join(f"{i}:\n" + "".join(f"line {i} {j} \n" for j in range(i % 40)) + "\n" for i in texts)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        items = read_item_files(spark, written(tmp_path, a=old + new))
        assert dict(map(tuple, items.collect())) == texts
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
