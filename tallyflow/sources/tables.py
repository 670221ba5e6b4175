"""Reading the feeds as tables, and their fixed record layouts.

Each feed has a fixed, positional record layout.  When a feed arrives as
Parquet the layout names the columns to read; when it arrives as delimited
text lines the same layout says which field holds what and how to type it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed record layouts: field name and Spark type, in file order.
TRIP_LAYOUT = [
    ("cab_id", "string"), ("plate", "string"), ("cab_type", "string"), ("driver", "string"),
    ("ongoing", "string"), ("pickup", "string"), ("destination", "string"), ("passengers", "string"),
]
PERSON_LAYOUT = [("person_id", "bigint"), ("name", "string")]
PLACE_LAYOUT = [("person_id", "bigint"), ("place", "string")]
SALES_LAYOUT = [
    ("sale_date", "string"), ("month", "string"), ("category", "string"), ("product", "string"),
    ("profit", "int"),
]
READING_LAYOUT = [("series_id", "bigint"), ("reading", "bigint")]
NUMBER_LAYOUT = [("n", "int")]
PEOPLE_LAYOUT = [
    ("person_ref", "string"), ("first_name", "string"), ("last_name", "string"), ("gender", "string"),
]
VISIT_LAYOUT = [
    ("user_id", "string"), ("network", "string"), ("ip", "string"), ("country", "string"),
    ("website", "string"), ("time_spent", "string"),
]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table; ``columns`` narrows the scan to what the job uses."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_layout(
    spark: SparkSession, base_dir: str, name: str, layout: Sequence[tuple[str, str]],
    extra: Sequence[str] = (),
) -> DataFrame:
    """Read the layout's fields (plus ``extra`` columns such as seq) from a Parquet feed."""
    cols = [*extra, *[n for n, _ in layout]]
    return read_table(spark, base_dir, name, cols)


def parse_delimited(lines: DataFrame, layout: Sequence[tuple[str, str]], sep: str = ",",
                    text_col: str = "value") -> DataFrame:
    """Type delimited text lines with a fixed layout.

    No quoting and no trimming; extra fields are ignored.  A missing field or
    a bad number fails the job if that field is read, as a malformed record
    should; a null line gives nulls.
    """
    parts = F.split(F.col(text_col), re.escape(sep), -1)
    cols = [F.element_at(parts, i + 1).cast(t).alias(n) for i, (n, t) in enumerate(layout)]
    keep = [c for c in lines.columns if c != text_col]
    return lines.select(*keep, *cols)


def read_delimited(spark: SparkSession, path: str, layout: Sequence[tuple[str, str]], sep: str = ",") -> DataFrame:
    """Read a headerless delimited text file, one record per line, with a fixed layout."""
    return parse_delimited(spark.read.text(path), layout, sep)
