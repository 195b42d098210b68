"""Batch jobs that connect sources, operators and sinks and define the order of writes."""
