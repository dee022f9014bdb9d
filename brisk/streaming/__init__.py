"""Structured Streaming versions of the incremental jobs.

Each job is a stateful streaming aggregation in update mode: the state store
keeps the running totals per key, every micro-batch emits the keys whose
totals changed, and the checkpoint records both source progress and state,
so a stop and restart neither loses nor double counts input."""
