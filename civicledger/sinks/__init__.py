"""Writers: bundles of named tables, per-group extracts, partitioned and keyed tables."""
