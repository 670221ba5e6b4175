"""Text line outputs: delimited lines written to a folder, optionally as one file.

Values are rendered with Spark's own casts; a null field prints as
``null``, as a record's text form would.  ``single_file`` asks for one part
file per output folder: one task sorts and writes all rows, which is meant
for report-sized outputs.  Without it every partition writes its own part
file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def delimited_line(cols: Sequence[Column | str], sep: str) -> Column:
    """Fields joined by ``sep`` without quoting."""
    return F.concat_ws(sep, *[_text(c) for c in cols])


def write_lines(
    df: DataFrame,
    path: str,
    line: Column,
    order_by: Sequence[str] = (),
    single_file: bool = False,
    mode: str = "overwrite",
) -> None:
    """Write one text line per row into the folder ``path``."""
    out = df.select(*order_by, line.alias("value"))
    if single_file:
        out = out.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.select("value").write.mode(mode).text(path)
