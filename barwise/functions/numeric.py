"""Scalar column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_up(col: Column, places: int) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d``: halves round up, as the signal
    records print them. Null stays null."""
    scale = float(10 ** places)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so that comparisons with it are false, not true."""
    return F.nanvl(col, F.lit(None).cast("double"))


def argmax_index(arr: Column) -> Column:
    """Zero-based index of the largest element; ties go to the lowest index."""
    return (F.array_position(arr, F.array_max(arr)) - F.lit(1)).cast("int")
