"""Data sources and schemas for the exports."""
