"""Structured Streaming jobs that incrementally update stored results.

Results are independent of batch size and arrival order, and late data is never dropped. This rules out watermarks,
so previously seen IDs stay in state indefinitely. State is kept on disk in RocksDB.
"""
