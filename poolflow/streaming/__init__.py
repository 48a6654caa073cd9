"""Structured Streaming jobs that incrementally update stored tables.

Logs can arrive weeks late and be redelivered long afterwards, yet results must be exact. A
watermark alone can't guarantee that, and without one Spark's state would retain every swap. So:

* per-pool state (one row per pool) lives in Spark's state store;
* so do recent keys and open windows, bounded by a watermark that late rows bypass;
* data that grows with traffic goes to a stored table, and each batch reads only the part it needs.

Every step of a micro-batch is idempotent, so restarting a stream with the same folder neither
loses nor duplicates data.
"""
