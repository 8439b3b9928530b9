"""Structured Streaming forms of the batch jobs.

- ``streams``: file-stream ingest, watermark dedup, the exact recent-listings rule, detail parsing,
  running counts, keyed upserts and per-batch audit rows.
- ``keyed``: a hash-bucketed keyed table that micro-batches merge into bucket by bucket.
"""
