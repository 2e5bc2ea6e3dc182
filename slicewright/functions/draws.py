"""Repeatable per-cell random draws.

A cell's value is a pure function of ``(seed, column, slice, row)``, so the same
parameters give the same table whatever the partitioning, batching or retries.
``rand(seed)`` does not have that property: its stream depends on partitioning.
The draw is Spark's ``xxhash64``, evaluated in generated code on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, column: str, slice_col: Column, row_col: Column) -> Column:
    """A signed 64-bit hash of the cell's coordinates; reduce it with ``pmod``."""
    return F.xxhash64(
        F.lit(int(seed)).cast("long"),
        F.lit(column),
        slice_col.cast("string"),
        row_col.cast("long"),
    )


def uniform_index(seed: int, column: str, slice_col: Column, row_col: Column, size) -> Column:
    """A uniform integer in ``0 .. size-1``; ``size`` is an int or a long Column."""
    size_col = size if isinstance(size, Column) else F.lit(int(size)).cast("long")
    return F.pmod(draw(seed, column, slice_col, row_col), size_col)


def uniform_int(seed: int, column: str, slice_col: Column, row_col: Column, lo: int, hi: int) -> Column:
    """A uniform long in ``lo .. hi``, both ends included."""
    if hi < lo:
        raise ValueError(f"empty range {lo}..{hi}")
    return F.lit(int(lo)).cast("long") + uniform_index(seed, column, slice_col, row_col, hi - lo + 1)


def coin(seed: int, column: str, slice_col: Column, row_col: Column) -> Column:
    """A fair coin."""
    return uniform_index(seed, column, slice_col, row_col, 2) == 0


def permuted(seed: int, column: str, number: Column, bits: int) -> Column:
    """A keyed permutation of the numbers ``0 .. 2**bits - 1``: different numbers give
    different results, in no visible order. A Feistel network of four rounds, so it
    needs no table and no shuffle. ``bits`` must be even; larger numbers raise."""
    if bits % 2 or not 2 <= bits <= 62:
        raise ValueError(f"{bits} bits can't be halved")
    half, mask = bits // 2, F.lit((1 << bits // 2) - 1).cast("long")
    number = F.when(number < F.lit(1 << bits), number.cast("long")).otherwise(
        F.raise_error(F.lit(f"column {column} can't hold more than {1 << bits} different values")).cast("long"))
    left, right = F.shiftright(number, half), number.bitwiseAND(mask)
    for turn in range(4):
        mixed = F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(column), F.lit(turn), right)
        left, right = right, left.bitwiseXOR(mixed.bitwiseAND(mask))
    return F.shiftleft(left, half).bitwiseOR(right)
