"""Gap-free numbering and bounded, cycling sequences.

Rows are numbered in a stated order without gaps by writing them in one global order (range
partitioning plus a local sort) and adding each file's row offset to the row's index in its
file. Nothing passes through one task, and the numbers do not depend on how the input was
partitioned.

A sequence hands out values ``first, first + k, ...`` up to ``max_value``; a cycling sequence
then restarts at ``min_value``. ``current_value`` is the last value handed out (NULL when none
was), so the next value is ``start_with`` for a fresh sequence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keycell.operators.layout import read_sorted_files, read_with_positions, write_sorted


@dataclass(frozen=True)
class SequenceSpec:
    name: str
    start_with: int
    increment_by: int
    min_value: int
    max_value: int
    cycle: bool
    current_value: int | None = None

    def __post_init__(self):
        if self.increment_by <= 0:
            raise ValueError("only ascending sequences are supported")
        if not self.min_value <= self.start_with <= self.max_value:
            raise ValueError("start_with lies outside [min_value, max_value]")

    @property
    def first(self) -> int:
        """The next value to hand out."""
        if self.current_value is None:
            return self.start_with
        nxt = self.current_value + self.increment_by
        if nxt > self.max_value:
            if not self.cycle:
                raise ValueError(f"sequence {self.name} is exhausted")
            return self.min_value
        return nxt

    @property
    def first_lap(self) -> int:
        """How many values are handed out before the first wrap."""
        return (self.max_value - self.first) // self.increment_by + 1

    @property
    def lap(self) -> int:
        """Values in one full cycle from min_value."""
        return (self.max_value - self.min_value) // self.increment_by + 1

    def value_at(self, i: int) -> int:
        """The value of draw ``i`` (0-based) from the current position."""
        if i < self.first_lap:
            return self.first + self.increment_by * i
        if not self.cycle:
            raise ValueError(f"sequence {self.name} is exhausted")
        return self.min_value + self.increment_by * ((i - self.first_lap) % self.lap)

    def advanced(self, n: int) -> "SequenceSpec":
        """The sequence after ``n`` draws."""
        if n <= 0:
            return self
        return replace(self, current_value=self.value_at(n - 1))

    @classmethod
    def from_row(cls, row) -> "SequenceSpec":
        return cls(
            name=row["seq_name"],
            start_with=int(row["start_with"]),
            increment_by=int(row["increment_by"]),
            min_value=int(row["min_value"]),
            max_value=int(row["max_value"]),
            cycle=bool(row["cycle"]),
            current_value=None if row["current_value"] is None else int(row["current_value"]),
        )


def sequence_value(pos: Column, spec: SequenceSpec) -> Column:
    """Column expression for the value of draw ``pos`` (0-based)."""
    k = spec.increment_by
    first_lap = spec.first_lap
    in_first = F.lit(spec.first) + pos * F.lit(k)
    if spec.cycle:
        later = F.lit(spec.min_value) + F.lit(k) * F.pmod(pos - F.lit(first_lap), F.lit(spec.lap))
    else:
        later = F.raise_error(F.lit(f"sequence {spec.name} is exhausted")).cast("bigint")
    return F.when(pos < F.lit(first_lap), in_first).otherwise(later).cast("bigint")


def number_rows(df: DataFrame, order: Sequence[str], path: str, pos: str = "pos") -> DataFrame:
    """Rows with a gap-free 0-based position in the given order (ties in any order).

    The rows are written once to ``path`` in global order; positions come from the files.
    """
    write_sorted(df, order, path)
    return read_with_positions(df.sparkSession, path, pos)


def assign_sequence(
    df: DataFrame, order: Sequence[str], spec: SequenceSpec, path: str, out: str = "seq_value"
) -> DataFrame:
    """Give each row the next sequence value in the stated row order, without gaps."""
    numbered = number_rows(df, order, path, "__pos")
    return numbered.withColumn(out, sequence_value(F.col("__pos"), spec)).drop("__pos")


def audit_draws(draws: DataFrame, order: str, number: str, spec: SequenceSpec, path: str) -> DataFrame:
    """Numbers of a cycling sequence that were skipped or handed out more than once.

    ``draws`` has a row for each draw: the integer ``order`` in which they happened and the ``number``
    drawn. A row of kind ``gap`` names the first and last number skipped before a draw, and how many;
    the first number is the greater one if the gap spans the restart. A row of kind ``repeat`` names a
    number, how many rows drew it and the first of them. Repeated rows are one draw for gaps and count
    one by one as repeats. Rows with NULL in either column are left out.

    Draws are written in order to ``path``; each file's first draw follows the last one of the file
    before, so no task sees them all.
    """
    valid = draws.select(F.col(order).alias("draw"), F.col(number).alias("number")).dropna()
    write_sorted(valid.distinct(), ["draw", "number"], path)
    rows = read_sorted_files(draws.sparkSession, path)
    last = rows.groupBy("part", "file").agg(F.max(F.struct("draw", "number"))["number"].alias("last"))
    carried = last.select("file", F.lag("last").over(Window.orderBy("part", "file")).alias("carried"))
    before = F.lag("number").over(Window.partitionBy("file").orderBy("draw", "number"))
    pairs = rows.withColumn("before", before).join(carried, "file").select(
        "draw",
        F.expr(f"(number - {spec.min_value}L) DIV {spec.increment_by}").alias("place"),
        F.expr(f"(coalesce(before, carried) - {spec.min_value}L) DIV {spec.increment_by}").alias("place_before"),
    )

    def at(place: Column) -> Column:
        return F.pmod(place, F.lit(spec.lap)) * spec.increment_by + spec.min_value

    gaps = pairs.select(
        F.lit("gap").alias("kind"), F.col("draw").alias(order), at(F.col("place_before") + 1).alias("first_number"),
        at(F.col("place") - 1).alias("last_number"),
        F.pmod(F.col("place") - F.col("place_before") - 1, F.lit(spec.lap)).alias("amount"),
    ).filter("amount > 0")
    repeats = valid.groupBy("number").agg(F.min("draw").alias(order), F.count("*").alias("amount")).filter("amount > 1")
    return gaps.unionByName(
        repeats.select(F.lit("repeat").alias("kind"), order, F.col("number").alias("first_number"), F.col("number").alias("last_number"), "amount")
    )
