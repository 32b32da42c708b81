"""Reusable DataFrame operators: aggregates, joins, ranking, ordered groups, sets."""
