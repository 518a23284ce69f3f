"""Jobs over raw files: the text corpus, station logs and pollution CSV lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import sensors as ops
from ridgeline.operators import words
from ridgeline.operators.ordering import with_positions
from ridgeline.session import new_output_dir, read_table
from ridgeline.sources import corpus
from ridgeline.sources.keyvalue import read_pairs, write_pairs
from ridgeline.sources.lines import pollution_scan, sensor_scan
from ridgeline.sources.sinks import write_ordered_text


def _write_lines_in_order(positioned: DataFrame, column: str, path: str, encoding: str | None = None) -> None:
    """Write ``column`` as text, one line for each row, in the order of ``position`` across the part files.

    With ``encoding`` the line is written as those bytes instead of UTF-8.
    """
    value = F.col(column)
    if encoding:
        value = F.encode(value, encoding).cast("string")
    write_ordered_text(positioned, value, ["position"], path)


def corpus_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_scan(read_table(spark, tables_dir, "corpus_files"))


def corpus_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_counts(read_table(spark, tables_dir, "corpus_files"))


def corpus_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate the corpus, file by file in path order, into one Latin-1 text output.

    Writes the merged lines (each followed by '\\n') and a one-line summary of the number of
    files and lines merged; returns the merged lines with their global positions.
    """
    files = read_table(spark, tables_dir, "corpus_files")
    lines = corpus.corpus_scan(files)
    merged = with_positions(lines, ["path", "line_no"])
    out = new_output_dir(spark, "corpus_merge")
    _write_lines_in_order(merged, "line", os.path.join(out, "merged"), encoding="ISO-8859-1")
    corpus.corpus_counts(files).select(
        F.format_string("files=%d lines=%d", "n_files", "n_lines").alias("value")
    ).coalesce(1).write.text(os.path.join(out, "summary"))
    return merged.select("position", "path", "line_no", "line")


def sensor_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_scan(read_table(spark, tables_dir, "sensor_lines"))


def pollution_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pollution_scan(read_table(spark, tables_dir, "pollution_lines"))


def sensor_merge_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid station readings as one comma-separated text output ordered by epoch."""
    merged = ops.sensor_merge_sorted(read_table(spark, tables_dir, "sensor_lines"))
    _write_lines_in_order(merged, "line_out", new_output_dir(spark, "sensor_merge_sorted"))
    return merged


def pollution_merge_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid pollution lines as one text output ordered by the time text."""
    merged = ops.pollution_merge_sorted(read_table(spark, tables_dir, "pollution_lines"))
    _write_lines_in_order(merged, "line_out", new_output_dir(spark, "pollution_merge_sorted"))
    return merged


def sensor_pair_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store (station, solar current) pairs as a SequenceFile, read them back, average per station."""
    readings = sensor_scan(read_table(spark, tables_dir, "sensor_lines"))
    out = new_output_dir(spark, "sensor_pairs")
    write_pairs(readings, "station_id", "solar_current", out)
    pairs = read_pairs(spark, out, key="station_id", value="value")
    return ops.station_means(pairs)


def corpus_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word of the corpus occurs, and in how many files."""
    return words.word_counts(corpus_scan_job(spark, tables_dir))


def corpus_collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 pairs of neighboring words of the corpus that are most beyond chance."""
    return words.collocations(corpus_scan_job(spark, tables_dir))


def pollution_station_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with ozone above 180 in a row of at least three such readings of their station."""
    return ops.ozone_alerts(pollution_scan(read_table(spark, tables_dir, "pollution_lines")))


def station_daily_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day: valid readings and the range and mean of solar current."""
    return ops.station_daily_profile(sensor_scan(read_table(spark, tables_dir, "sensor_lines")))


def pollution_daily_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coordinate pair and UTC day: valid readings and the range and mean of ozone."""
    return ops.pollution_daily_profile(pollution_scan(read_table(spark, tables_dir, "pollution_lines")))


# Reference SQL (DuckDB) over the input tables, used by the tests -------------------------

_CORPUS_LINES = r"""
    SELECT path, CAST(l.pos AS BIGINT) AS line_no, l.line AS line
    FROM (
      SELECT path, text,
             CASE WHEN text = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)\z', ''), '\r\n|\n|\r') END AS lines
      FROM (SELECT path,
              array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
                                             lambda x: chr(CAST('0x' || x AS INTEGER))), '') AS text
       FROM corpus_files WHERE ends_with(path, '.txt'))
    ), LATERAL (SELECT unnest(lines) AS line, generate_subscripts(lines, 1) AS pos) AS l
"""

_INT = "'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _all(fields: str, first: int, last: int, pattern: str, cast: str) -> str:
    return " AND ".join(
        f"(regexp_matches({fields}[{i + 1}], {pattern}) AND TRY_CAST({fields}[{i + 1}] AS {cast}) IS NOT NULL)"
        for i in range(first, last + 1)
    )


_SENSOR_VALID = f"""
    SELECT *, regexp_split_to_array(regexp_replace(line, '\\s+$', ''), '\\s+') AS f FROM sensor_lines
"""

VALID_SENSOR_LINES_SQL = f"""
    SELECT * FROM ({_SENSOR_VALID})
    WHERE len(f) >= 19 AND {_all('f', 0, 7, _INT, 'INTEGER')} AND {_all('f', 8, 18, _DEC, 'DOUBLE')}
"""

_POLLUTION_VALID = """
    SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM pollution_lines
"""

VALID_POLLUTION_LINES_SQL = f"""
    SELECT * FROM ({_POLLUTION_VALID})
    WHERE len(f) >= 8 AND {_all('f', 0, 4, _INT, 'INTEGER')} AND {_all('f', 5, 6, _DEC, 'DOUBLE')}
"""

CORPUS_SCAN_SQL = _CORPUS_LINES

CORPUS_COUNTS_SQL = f"""
SELECT (SELECT COUNT(*) FROM corpus_files WHERE ends_with(path, '.txt')) AS n_files,
       (SELECT COUNT(*) FROM ({_CORPUS_LINES})) AS n_lines
"""

CORPUS_MERGE_SQL = f"""
SELECT row_number() OVER (ORDER BY path, line_no) AS position, path, line_no, line FROM ({_CORPUS_LINES})
"""

SENSOR_SCAN_SQL = f"""
SELECT file_name, line_no, CAST(f[1] AS INTEGER) AS station_id, CAST(f[8] AS BIGINT) AS epoch_s,
       to_timestamp(CAST(f[8] AS BIGINT)) AS event_ts, CAST(f[17] AS DOUBLE) AS solar_current, received_at
FROM ({VALID_SENSOR_LINES_SQL})
"""

POLLUTION_SCAN_SQL = f"""
SELECT file_name, line_no, CAST(f[1] AS INTEGER) AS ozone, f[6] || ',' || f[7] AS station_key,
       f[8] AS ts_text,
       CASE WHEN regexp_full_match(f[8], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(f[8], '%Y-%m-%d %H:%M:%S') END AS event_ts,
       received_at
FROM ({VALID_POLLUTION_LINES_SQL})
"""

SENSOR_MERGE_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY epoch_s, line_out) AS position, epoch_s, line_out FROM (
  SELECT CAST(f[8] AS BIGINT) AS epoch_s, array_to_string(f, ',') AS line_out
  FROM ({VALID_SENSOR_LINES_SQL}) WHERE ends_with(file_name, 'txt'))
"""

POLLUTION_MERGE_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY ts_text, line_out) AS position, ts_text, line_out FROM (
  SELECT f[8] AS ts_text, array_to_string(f, ',') AS line_out
  FROM ({VALID_POLLUTION_LINES_SQL}) WHERE ends_with(file_name, 'csv'))
"""

SENSOR_PAIR_MEANS_SQL = f"""
SELECT CAST(f[1] AS INTEGER) AS station_id, SUM(CAST(f[17] AS DOUBLE)) / COUNT(*) AS mean_value,
       COUNT(*) AS n
FROM ({VALID_SENSOR_LINES_SQL}) GROUP BY 1
"""

STATION_DAILY_PROFILE_SQL = f"""
SELECT CAST(f[1] AS INTEGER) AS station_id,
       CAST(DATE '1970-01-01' + CAST(floor(CAST(f[8] AS BIGINT) / 86400) AS INTEGER) AS DATE) AS day,
       COUNT(*) AS n_readings, MIN(CAST(f[17] AS DOUBLE)) AS min_solar, MAX(CAST(f[17] AS DOUBLE)) AS max_solar,
       AVG(CAST(f[17] AS DOUBLE)) AS mean_solar
FROM ({VALID_SENSOR_LINES_SQL}) GROUP BY 1, 2
"""

POLLUTION_DAILY_PROFILE_SQL = f"""
SELECT station_key, CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE) AS day,
       COUNT(*) AS n_readings, MIN(ozone) AS min_ozone, MAX(ozone) AS max_ozone, AVG(ozone) AS mean_ozone
FROM (SELECT station_key, ozone, event_ts AS ts FROM ({POLLUTION_SCAN_SQL})) WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

_LINE_WORDS = f"""
SELECT path, line_no, regexp_extract_all(lower(line), '[\\p{{L}}\\p{{N}}]+') AS words FROM ({_CORPUS_LINES})
"""

CORPUS_WORD_COUNTS_SQL = f"""
SELECT word, COUNT(*) AS n_occurrences, COUNT(DISTINCT path) AS n_files
FROM (SELECT path, unnest(words) AS word FROM ({_LINE_WORDS})) GROUP BY word
"""

CORPUS_COLLOCATIONS_SQL = f"""
WITH p AS (SELECT words[i] AS first_word, words[i + 1] AS second_word FROM ({_LINE_WORDS}), unnest(range(1, len(words))) AS t(i)),
c AS (SELECT first_word, second_word, COUNT(*) AS n FROM p GROUP BY ALL),
t AS (SELECT *, SUM(n) OVER (PARTITION BY first_word)::DOUBLE AS a, SUM(n) OVER (PARTITION BY second_word)::DOUBLE AS b,
             SUM(n) OVER ()::DOUBLE AS total FROM c),
s AS (SELECT first_word, second_word, n, round(2 * (n * ln(n * total / (a * b))
        + CASE WHEN a > n THEN (a - n) * ln((a - n) * total / (a * (total - b))) ELSE 0 END
        + CASE WHEN b > n THEN (b - n) * ln((b - n) * total / ((total - a) * b)) ELSE 0 END
        + CASE WHEN total - a - b + n > 0 THEN (total - a - b + n) * ln((total - a - b + n) * total / ((total - a) * (total - b))) ELSE 0 END), 3) AS score
      FROM t WHERE n * total > a * b)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first_word, second_word) AS INTEGER) AS rank, * FROM s QUALIFY rank <= 100
"""

POLLUTION_STATION_ALERTS_SQL = f"""
WITH r AS (SELECT station_key, event_ts, MAX(ozone) AS ozone FROM ({POLLUTION_SCAN_SQL}) WHERE event_ts IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY station_key ORDER BY event_ts) AS i FROM r),
h AS (SELECT *, i - row_number() OVER (PARTITION BY station_key ORDER BY event_ts) AS run FROM n WHERE ozone > 180)
SELECT station_key, event_ts, ozone FROM h QUALIFY COUNT(*) OVER (PARTITION BY station_key, run) >= 3
"""
