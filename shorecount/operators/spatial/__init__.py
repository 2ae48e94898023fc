"""Polygon and grid operators, partitioned by tile to limit the data held by each task."""
