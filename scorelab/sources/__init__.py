"""Data sources and sinks: the feature catalog, input tables, snapshots and job outputs."""
