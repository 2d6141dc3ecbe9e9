"""DataFrame operators: preparation, joins, aggregates, windows, sets, sinks and checks."""
