"""Streaming readers for the feeds.

A feed is a folder that receives Parquet files over time.  The file source
reads files in arrival order; ``max_files_per_trigger`` bounds how much one
micro-batch takes.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.session import is_folder
from tallyflow.sources.tables import parse_delimited


def stream_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` (optionally those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the table ``<base_dir>/<name>.parquet``.

    A single file is streamed through a file-name filter on ``base_dir``; a
    folder of part files is streamed as the folder, on any file system.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return stream_feed(spark, path, schema, None, max_files_per_trigger)
    return stream_feed(spark, base_dir, schema, f"{name}.parquet", max_files_per_trigger)


def stream_delimited(
    spark: SparkSession,
    folder: str,
    layout: Sequence[tuple[str, str]],
    sep: str = ",",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream headerless delimited text files from ``folder``, one record per line, typed by ``layout``.

    The same parsing as the batch reader applies, so a stream and a batch
    read of the same files give the same rows.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return parse_delimited(reader.load(folder), layout, sep)
