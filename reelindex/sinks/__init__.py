"""Sinks for tables, watermarks and bulk requests, all safe to interrupt and rerun."""
