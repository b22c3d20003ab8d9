"""DataFrame operators: typing and validation, grouped sums and ordering,
the card self-join, event-time windows, arrival replay and keyed upserts."""
