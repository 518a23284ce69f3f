"""Binary key-value files: pairs come back as written, other readers understand them, failures leave nothing."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from ridgeline.sources import keyvalue


def test_pairs_come_back(spark, tmp_path):
    pairs = spark.range(100_000).selectExpr("cast(id % 77 - 5 AS int) AS station", "id / 7 AS current").repartition(3)
    folder = str(tmp_path / "pairs")
    keyvalue.write_pairs(pairs, "station", "current", folder)
    keyvalue.write_pairs(pairs.limit(0), "station", "current", folder)
    back = keyvalue.read_pairs(spark, folder, "station", "current")
    assert back.dtypes == pairs.dtypes
    assert back.exceptAll(pairs).count() == 0 and back.count() == 100_000


def test_other_readers_understand_the_files(spark, tmp_path):
    keyvalue.write_pairs(spark.createDataFrame([(1, 0.5), (-2, 1e300), (3, None)], "k int, v double"), "k", "v", str(tmp_path / "pairs"))
    read = spark.sparkContext.sequenceFile(str(tmp_path / "pairs"), "org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.DoubleWritable")
    assert sorted(read.collect()) == [(-2, 1e300), (1, 0.5)]


def test_files_of_other_writers_are_read(spark, tmp_path):
    rows = [(i, i / 3) for i in range(5000)]
    spark.sparkContext.parallelize(rows, 2).saveAsSequenceFile(str(tmp_path / "pairs"))
    assert sorted(map(tuple, keyvalue.read_pairs(spark, str(tmp_path / "pairs")).collect())) == rows


def test_a_failed_job_leaves_no_pairs(spark, tmp_path):
    pairs = spark.range(0, 100, 1, 4).selectExpr("id AS k", "if(id = 99, raise_error('bad row'), 1.0D) AS v")
    with pytest.raises(PySparkException, match="bad row"):
        keyvalue.write_pairs(pairs, "k", "v", str(tmp_path / "pairs"))
    assert not [f for f in (tmp_path / "pairs").iterdir() if not f.name.startswith(".")]


def test_an_empty_folder_has_no_pairs(spark, tmp_path):
    assert keyvalue.read_pairs(spark, str(tmp_path)).count() == 0
