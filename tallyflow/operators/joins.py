"""Bag equi-joins with text fill for the missing side.

Outer joins are assembled from an inner join and anti joins against the
*distinct* keys of the other side:

* left  = inner + (left rows whose key has no right row)
* right = inner + (right rows whose key has no left row)
* full  = inner + both unmatched sets

A sort-merge outer join cannot split a hot key on its preserved side's
partner (adaptive skew handling only splits the inner join's sides and the
streamed side of a left/right join), so a key holding a third of one table
would land in one task.  Here the inner join is skew-split by adaptive
execution, and the anti joins see one row per key on their build side.
Missing text fields become a fill text (``NULL``) while real nulls of
matched rows stay null, because fill is applied only to rows that had no
partner at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILL_TEXT = "NULL"


def _fill(df: DataFrame, columns: Sequence[str], text: str) -> DataFrame:
    return df.withColumns({c: F.lit(text) for c in columns})


def filled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    fill_text: str = FILL_TEXT,
    hint: str | None = None,
) -> DataFrame:
    """Join ``left`` and ``right`` on ``key`` with bag semantics.

    ``how`` is ``inner``, ``left``, ``right`` or ``full``.  Output columns are
    the key, then the left columns, then the right columns.  Rows without a
    partner get ``fill_text`` in the other side's (text) columns; the key of
    an unmatched row is its own key, so it is never null.  ``hint`` passes a
    join strategy hint to Spark.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    if hint:
        # A strategy hint for the inner join (for example "shuffle_hash" or
        # "merge"); without one Spark and adaptive execution choose.
        right = right.hint(hint)
    lcols = [c for c in left.columns if c != key]
    rcols = [c for c in right.columns if c != key]
    out_cols = [key, *lcols, *rcols]
    parts = [left.join(right, key, "inner").select(*out_cols)]
    if how in ("left", "full"):
        right_keys = right.select(key).distinct()
        lonely = left.join(right_keys, key, "left_anti")
        parts.append(_fill(lonely, rcols, fill_text).select(*out_cols))
    if how in ("right", "full"):
        left_keys = left.select(key).distinct()
        lonely = right.join(left_keys, key, "left_anti")
        parts.append(_fill(lonely, lcols, fill_text).select(*out_cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_matches(keys: DataFrame, rows: DataFrame, key: str, name: str = "matches") -> DataFrame:
    """For every distinct key of ``keys``, how many rows of ``rows`` carry it (0 included).

    ``rows`` is pre-aggregated per key before the join, so a hot key costs
    one row per map partition on the shuffle.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    distinct_keys = keys.select(key).distinct()
    return distinct_keys.join(counts, key, "left").select(
        key, F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias(name)
    )
