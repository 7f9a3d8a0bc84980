"""Structured Streaming jobs that incrementally update result tables as files arrive.

Payments and invoices can arrive months late and must still be counted, so no job uses a watermark.
State with one row per group and day is small, and is either held in Spark's state store or fully
overwritten. State with one row per job or designer uses a keyed aggregation in update mode on
RocksDB, so each micro-batch reads and emits only the keys it touches.
"""
