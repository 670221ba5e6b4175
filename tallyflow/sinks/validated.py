"""Writing validated records and their quarantine in one pass.

Ingestion splits records into typed rows and rows set aside with a reason.
Writing the two as separate outputs would read and de-duplicate the input
twice; here both go out in one write, as one table partitioned by
``status`` (``typed`` or ``quarantined``).  Raw fields are stored only for
quarantined rows, so typed rows carry no copy of their text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TYPED = "typed"
QUARANTINED = "quarantined"


def write_validated(
    rows: DataFrame,
    typed: Sequence[Column],
    raw: Sequence[str],
    ok: Column,
    reason: Column | str,
    path: str,
) -> None:
    """Write typed columns for rows passing ``ok`` and raw columns plus ``reason`` for the rest.

    The folder ``path`` is replaced as a whole, so a re-run writes every
    record exactly once.
    """
    why = F.lit(reason) if isinstance(reason, str) else reason
    out = rows.select(
        *typed,
        *[F.when(~ok, F.col(c)).alias(f"raw_{c}") for c in raw],
        F.when(~ok, why).alias("reason"),
        F.when(ok, F.lit(TYPED)).otherwise(F.lit(QUARANTINED)).alias("status"),
    )
    out.write.mode("overwrite").partitionBy("status").parquet(path)


def read_typed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The typed rows of a validated table."""
    return spark.read.parquet(path).where(F.col("status") == TYPED).select(*columns)


def read_quarantine(spark: SparkSession, path: str, keys: Sequence[str], raw: Sequence[str]) -> DataFrame:
    """The quarantined rows: their keys, raw fields (under their own names) and reason."""
    table = spark.read.parquet(path).where(F.col("status") == QUARANTINED)
    return table.select(*keys, *[F.col(f"raw_{c}").alias(c) for c in raw], "reason")
