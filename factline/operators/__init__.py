"""Table-agnostic DataFrame operators: checks, dedup, cleaning, joins, analytics."""
