"""Generic table operations: joins, reshapes, aggregates, column and row helpers."""
