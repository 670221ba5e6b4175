"""Structured Streaming forms of the per-record and windowed reports.

``sources`` reads feed folders as streams, ``stored_scan`` keeps the buckets of
a running scan between runs, and ``jobs`` wires both to the reports and their
text outputs.
"""
