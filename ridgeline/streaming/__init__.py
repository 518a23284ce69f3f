"""Structured Streaming jobs: typed ingest, sliding-window maxima and running taxi totals."""
