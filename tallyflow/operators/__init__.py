"""DataFrame operators: de-duplication, joins, grouped aggregates, running scans, windows, blocks, distinct counts.

Every operator takes and returns DataFrames and is built from Spark SQL
expressions, so Catalyst plans and distributes the work.
"""
