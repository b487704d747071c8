"""Column functions: event and processing time, user scalar, table and aggregate functions."""
