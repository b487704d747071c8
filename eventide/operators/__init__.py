"""DataFrame operators: windows, ordered per-key scans, joins, late data, ranking, sequences, routing and text."""
