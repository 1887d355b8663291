"""Batch jobs that write tables. Jobs that write to a store publish atomically, so they are always safe to rerun."""
