"""Batch jobs that modify a store. Each is safe to rerun after an interruption."""
