"""Batch jobs that write their results to storage. Each is safe to rerun, even after an interruption."""
