"""Structured Streaming jobs over experiment records and the change feed.

Every job takes a streaming DataFrame (any source: files landing in a folder, Kafka, a
table) and writes through a checkpointed query, so a stopped job restarts where its
last committed micro-batch ended and a replayed batch changes nothing twice.
"""
