"""Readers that validate raw records into typed rows, and writers for job outputs."""
