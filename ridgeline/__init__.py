"""ridgeline: Spark DataFrame jobs for taxi, census, sensor, text and rating analytics.

Subpackages:

* ``sources``   - readers that validate and type raw records, and writers for reports.
* ``functions`` - column expressions shared by many jobs (parsing, geometry, text).
* ``operators`` - DataFrame -> DataFrame analytics (aggregates, similarities, recommenders).
* ``plans``     - whole jobs of the form ``job(spark, tables_dir)`` reading the input tables.
* ``streaming`` - Structured Streaming versions of the ingest and windowed jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
