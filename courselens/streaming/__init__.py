"""Streaming monitors that incrementally update result tables as certificates and log entries arrive."""
