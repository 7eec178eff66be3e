"""Batch jobs that connect operators to input and output paths. Each is safe to rerun after an interruption."""
