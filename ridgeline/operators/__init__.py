"""DataFrame -> DataFrame analytics."""
