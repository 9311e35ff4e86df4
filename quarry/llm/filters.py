"""Filters of a fixed size that spare a shuffle most of the rows which a join would drop."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24


def member_test(ids: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that is true for all ids of a one-column table and for few others.

    It takes 2 MB whatever the number of ids.
    """
    cell = F.shiftrightunsigned(ids[0], 64 - FILTER_BITS)
    cells = ids.select(F.shiftright(cell, 6).alias("word"), (cell % 64).cast("int").alias("bit"))
    table = cells.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    def test(values: np.ndarray) -> np.ndarray:
        cell = values.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        word = shared.value.view(np.uint64)[(cell >> np.uint64(6)).astype(np.int64)]
        return (word >> (cell & np.uint64(63))) & np.uint64(1) == 1

    return test
