"""Structured Streaming jobs that incrementally update stored tables.

Readings can arrive days late and must still be counted, so no watermark could safely evict Spark's state. State is
kept in the tables instead: each micro-batch is pre-aggregated and merged into the affected day or bucket partitions,
in a commit that records the batch id. A batch replayed after a restart is detected and not applied twice.
"""
