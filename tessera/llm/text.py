"""Words of a text as column expressions, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but a space and the ASCII controls from tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it inside a lambda.

    Catalyst inlines column aliases, so an array built in one step and indexed
    in the next could be rebuilt for every element; a lambda variable cannot.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """All words of ``text`` in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def prefix_sums(values: Column, block: int = 256) -> Column:
    """For each element of a bigint array, the sum of all earlier elements.

    Arrays can only be grown by copying, so sums are built within blocks and
    over the blocks' totals, which keeps long arrays affordable.
    """

    def grow(array: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("before"))
        step = lambda s, x: F.struct((s["sum"] + x).alias("sum"), F.array_append(s["before"], s["sum"]).alias("before"))
        return F.aggregate(array, start, step)

    def over_blocks(blocks: Column) -> Column:
        offsets = grow(F.transform(blocks, lambda b: b["sum"]))["before"]
        return let(
            offsets,
            lambda starts: F.flatten(F.transform(blocks, lambda b, i: F.transform(b["before"], lambda x: x + F.get(starts, i)))),
        )

    def split(array: Column) -> Column:
        count = F.ceil(F.size(array) / block).cast("int")
        starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: grow(F.slice(array, i * block + 1, F.lit(block))))

    return let(values, lambda array: let(split(array), over_blocks))
