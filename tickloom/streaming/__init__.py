"""Structured Streaming jobs on the live feed.

Every job is a ``start_*`` function that takes a streaming DataFrame, so it works with a Kafka or
file source. All jobs are checkpointed and can restart without losing or duplicating rows.
"""
