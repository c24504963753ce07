"""DataFrame -> DataFrame operators: projections, deduplication, joins, quality checks, keys."""
