"""Batch jobs that create and maintain the stored warehouse. Each is safe to interrupt and rerun."""
