"""Continuous versions of the collectors and counters, with Structured Streaming.

Each job reads a feed folder as a file stream and handles every micro-batch
in ``foreachBatch``.  Writes are idempotent per batch: appends anti-join
against what the target already holds, and running state is written as one
version per batch id (``.../batch_id=N``), overwritten if Spark replays that
batch after a restart.  With the stream's checkpoint this gives
exactly-once results without keeping a second copy of the state.
"""
