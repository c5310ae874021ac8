"""A reproducible shuffle into shards, by a Feistel permutation of global row numbers.

Row ``i`` of ``n`` goes to position ``permute(i)``, and position ``p`` is slot ``p div n_shards`` of shard
``p mod n_shards``. Both directions are plain arithmetic, so a loader can work out which row a slot holds, and a new
seed gives a new epoch without renumbering. Everything here is built from SQL functions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hazecast.llm.columns import let, row_hash
from hazecast.llm.frames import number_rows

_N_SWAPS = 8


def _quotient(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))


@dataclass(frozen=True)
class FeistelShuffle:
    """A keyed bijection of 0 to ``n_rows - 1``.

    The network permutes the cells of the smallest near-square grid that holds ``n_rows``. A value that lands in
    one of the spare cells walks on along its cycle until it is back in range. It meets no spare cell twice, so
    their number, which is below the square root of ``n_rows``, bounds every walk.
    """

    n_rows: int
    seed: int = 0

    @property
    def height(self) -> int:
        return isqrt(max(self.n_rows - 1, 0)) + 1

    @property
    def width(self) -> int:
        return max(1, -(-self.n_rows // self.height))

    def permute(self, row_number: Column) -> Column:
        return self._walk(row_number.cast("long"), self._forward)

    def invert(self, position: Column) -> Column:
        return self._walk(position.cast("long"), self._backward)

    def _noise(self, swap: Column, half: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("long"), swap, half), self.height)

    def _forward(self, cell: Column) -> Column:
        def swap_halves(value: Column, swap: Column) -> Column:
            high = _quotient(value, self.width)
            low = value % self.width
            return low * self.height + (high + self._noise(swap, low)) % self.height

        return aggregate(sequence(lit(1), lit(_N_SWAPS)), cell, swap_halves)

    def _backward(self, cell: Column) -> Column:
        def swap_back(value: Column, swap: Column) -> Column:
            low = _quotient(value, self.height)
            return pmod(value - self._noise(swap, low), self.height) * self.width + low

        return aggregate(sequence(lit(_N_SWAPS), lit(1)), cell, swap_back)

    def _walk(self, start: Column, step: Callable[[Column], Column]) -> Column:
        spare_cells = array_repeat(lit(0), self.height * self.width - self.n_rows)

        def step_if_outside(cell: Column, _spare: Column) -> Column:
            return when(cell < self.n_rows, cell).otherwise(step(cell))

        def come_back(cell: Column) -> Column:
            return when(cell < self.n_rows, cell).otherwise(
                aggregate(spare_cells, cell, step_if_outside)
            )

        return let(step(start), come_back)


def assign_shards(
    rows: DataFrame, n_shards: int, seed: int = 0, order_by: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Slots run from 0 without gaps; shards differ by one row at most.

    Rows are numbered by ``order_by``, nulls first, and ties by a hash of all columns. So the result does not depend
    on the input's order or partitioning. Rows that are equal in every column each get a slot of their own.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    rows = rows.drop("row_number", "shard", "slot")
    numbered, n_rows = number_rows(rows, col(order_by), row_hash(rows))
    return numbered.withColumn(
        "position", FeistelShuffle(n_rows, seed).permute(col("number"))
    ).select(
        "row.*",
        col("number").alias("row_number"),
        (col("position") % n_shards).cast("int").alias("shard"),
        _quotient(col("position"), n_shards).alias("slot"),
    )


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = 0
) -> Column:
    """The number of the row that ``assign_shards`` puts into a slot."""
    return FeistelShuffle(n_rows, seed).invert(slot * n_shards + shard)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new folder with a subfolder per shard, whose files hold the slots in the order of their names."""
    in_order = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)
