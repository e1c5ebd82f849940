"""Structured Streaming jobs over landed quote frames, messages and ticks.

Every job reads a file source with a declared schema and rate-limited
micro-batches, keeps its offsets in a checkpoint, and writes either through
Spark's exactly-once file sink or through ``foreachBatch`` into a folder per
batch id that a retried batch overwrites. Either way a restart from the
checkpoint neither loses nor repeats rows.
"""
