"""Structured Streaming jobs that incrementally update a store.

Input may arrive out of order and late data is never dropped, so no job uses a watermark. Each
micro-batch publishes one store version together with its batch ID, which makes restarts idempotent.
"""
