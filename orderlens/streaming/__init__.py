"""Structured Streaming jobs over the order feed and payments.

Every job takes a streaming ``DataFrame`` (file, Kafka or any other source), a
checkpoint location and output folders, and returns the started query. Exactly
once results come from Spark's checkpointed offsets plus sinks that are
idempotent per micro-batch id.
"""
