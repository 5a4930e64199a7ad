"""Structured Streaming jobs: continuous ingest and summary maintenance.

Durable state lives in versioned tables, not in Spark's state store, so that
batch corrections (backfills, rebuilds) and the stream agree.  Each
micro-batch is applied with ``foreachBatch``; its id is committed with the
output, so a replayed micro-batch is recognised and skipped.
"""
