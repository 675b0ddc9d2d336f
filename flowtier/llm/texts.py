"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Words are separated by space and the control characters 9 to 13, nothing else.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all but the ``used`` columns in one struct, so that steps can add columns of any name."""
    others = [f"`{c}`" for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others).alias("others_") if others else F.lit(None).alias("others_"))


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of a table that ``set_aside`` made, in their order; added ones are dropped."""
    others = docs.schema["others_"].dataType
    inside = others.names if isinstance(others, StructType) else []
    return docs.select(*((F.col("others_")[c] if c in inside else F.col(c)).alias(c) for c in columns))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column laid end to end, and the bounds of
    each text in them.  A null text is an empty one."""
    column = column.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_blocks(column: pa.Array, max_bytes: int = 4_000_000):
    """The column in slices of about ``max_bytes`` of text: (first row, bytes, bounds)."""
    data, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end
