"""Sparse matrix multiplication on DataFrames in coordinate (row, column, value) format."""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from corate.operators.skew import tiled_join


class Semiring(NamedTuple):
    """The operations used to multiply two matrix elements and aggregate the products."""

    multiply: Callable[[Column, Column], Column]
    add: Callable[[Column], Column]


ARITHMETIC = Semiring(operator.mul, F.sum)
# With edge lengths as values, the min-plus product gives the shortest two-hop distances.
MIN_PLUS = Semiring(operator.add, F.min)


def multiply(
    left: DataFrame, right: DataFrame, semiring: Semiring = ARITHMETIC
) -> DataFrame:
    """Multiply two sparse matrices whose columns are, by position, row, column and value.

    Coordinates must be unique, and elements containing a null are dropped. To handle skew, the join
    of a dense column of ``left`` with a dense row of ``right`` is split across many tasks.

    Returns:
        ``row``, ``column``, the number of ``terms`` aggregated for that cell, and its ``value``.
    """
    left_cells = left.toDF("row", "via", "value").na.drop()
    right_cells = right.toDF("via", "column", "value2").na.drop()
    value = semiring.add(semiring.multiply(col("value"), col("value2")))
    grouped = tiled_join(left_cells, right_cells, "via").groupBy("row", "column")
    return grouped.agg(count("*").alias("terms"), value.alias("value"))
