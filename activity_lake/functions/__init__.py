"""Column expressions: the event-time parse rule, local labels and monthly periods."""
