"""DataFrame operators: version history, surrogate keys, joins and checks."""
