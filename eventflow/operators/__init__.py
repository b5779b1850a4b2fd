"""DataFrame operators: tokens, running aggregates, lookups, joins, windows,
event-time tracing, routing and user-function surfaces."""
