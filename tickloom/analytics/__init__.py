"""Analytics on silver and gold tables: dashboard series, alert analysis and pair price movements.

Arguments are named after their input tables: ``ticks`` are deduplicated ticks such as silver, and
``candles``, ``alerts`` and ``deviations`` are the gold tables. Raw tick inputs may contain
duplicates, as may inputs used in place of ``ticks`` in steps that duplicates do not affect.
"""
