"""Grouped reduction with a caller's own function, for merges that no built-in aggregate expresses."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SPAN = 1 << 20


def reduce_groups(df: DataFrame, keys: Sequence[str], order: str, merge: Callable[[dict, dict], dict], span: int = DEFAULT_SPAN) -> DataFrame:
    """Fold each key's rows, in ``order``, into one row with ``merge(so_far, next)``.

    ``merge`` takes and returns rows as dicts and must be associative, but need
    not be commutative.  ``order`` is a whole-number column, unique within a
    key.  A key's rows are folded in stretches of ``span`` order values, each in
    a task of its own, and the results in a second step, so a busy key is
    spread.  A row folded from several has the ``order`` of the first.  Null
    keys form a group; rows without an order value are left out.
    """
    columns = df.columns
    names = [*keys, "__stretch"]

    def fold(batches: Iterable[pd.DataFrame], group: list[str]) -> Iterator[pd.DataFrame]:
        held: tuple[tuple, dict] | None = None
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            done = []
            for row in batch.to_dict("records"):
                key = tuple(row[c] for c in group)
                if held and held[0] == key:
                    held = key, {**held[1], **merge(held[1], row), order: held[1][order]}
                else:
                    if held:
                        done.append(held[1])
                    held = key, row
            if done:
                yield pd.DataFrame(done, columns=batch.columns)
        if held:
            yield pd.DataFrame([held[1]], columns=[*columns, "__stretch"])

    rows = df.where(F.col(order).isNotNull()).withColumn("__stretch", F.expr(f"`{order}` div {int(span)}"))
    for group in (names, list(keys)):
        dealt = rows.repartition(*group) if group else rows.repartition(1)
        rows = dealt.sortWithinPartitions(*group, order).mapInPandas(lambda batches, group=group: fold(batches, group), rows.schema)
    return rows.select(*columns)
