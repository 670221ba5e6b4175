"""Collapsing redelivered records.

Feeds that redeliver a record repeat its ``seq`` with every column equal.
Selecting the needed columns (``seq`` included) and taking ``distinct`` keeps
exactly one copy per ``seq``.  ``distinct`` over plain columns plans as a hash
aggregate with no aggregate buffer, partially combined before the shuffle;
``dropDuplicates(["seq"])`` would carry ``first()`` buffers and fall back to
a sort-based aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def once_per_seq(df: DataFrame, columns: Sequence[str], seq: str = "seq") -> DataFrame:
    """One row per ``seq`` with the given columns, for feeds whose copies are identical."""
    cols = list(dict.fromkeys([seq, *columns]))
    return df.select(*cols).distinct()
