"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output directory for both its tables and its checkpoint,
so restarting with the same directory resumes the job. Late data is never dropped: there are no
watermarks, and state is stored in RocksDB or Parquet rather than on the heap.
"""
