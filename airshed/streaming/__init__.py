"""Structured Streaming jobs.

Per-city state is kept in Spark's keyed state store between micro-batches. It is prepended to each city's readings as a
few rows, so the batch operators can be reused and skewed cities are split into slices just as in a batch job.

After a failure, Spark replays a micro-batch with the same rows and state. All writes are idempotent: appends skip rows
that are already stored, repeated upserts have no further effect, and messages go only to topics that lack them.
"""
