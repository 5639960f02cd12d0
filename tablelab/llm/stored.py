"""Intermediate results that several later steps read, and bit maps of fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tablelab.session import run_dir

#: Bits in one row of Spark's bitmap functions.
_ROW_BITS = 32_768


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table in the shared checkpoint folder, and read back."""
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def collect_bits(values: DataFrame, bits: int) -> np.ndarray:
    """A packed bit map with a bit for each value of the one column of ``values``.

    Values are from 0 to 2 ** ``bits`` - 1. The bits are set on the cluster, so the driver
    gets no more than the map, an eighth of a byte per possible value.
    """
    value = F.col(values.columns[0]) + 1
    rows = (
        values.groupBy(F.bitmap_bucket_number(value).alias("row"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
        .toLocalIterator()
    )
    packed = np.zeros(max(1 << bits, _ROW_BITS) // 8, dtype=np.uint8)
    for row, data in rows:
        start = (row - 1) * _ROW_BITS // 8
        packed[start : start + len(data)] = np.frombuffer(bytes(data), dtype=np.uint8)
    return packed


def has_bit(packed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bit of each value is set."""
    shift = (values & np.uint64(7)).astype(np.uint8)
    return (packed[values >> np.uint64(3)] >> shift) & 1 == 1
