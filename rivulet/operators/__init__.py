"""DataFrame operators: rolling keyed aggregates, chunks, joins, routing, text,
sketches, watermarks and sessions, and iteration."""
