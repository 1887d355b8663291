"""Readers for input tables and CSV folders, and the versioned table store."""
