"""Batch jobs that handle I/O and reporting. The `run_*` functions are the entry points."""
