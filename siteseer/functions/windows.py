"""Expressions over a single sample window, stored as an array ordered from oldest to newest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, concat, element_at, expr, lit

# Added to a window's variance so that a constant window can be normalised.
VARIANCE_FLOOR = 1e-5


def array_elements_sql(column: str, length: int) -> list[str]:
    """Return a SQL expression for each element of an array column."""
    return [f"get({column}, {i})" for i in range(length)]


def balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree. A chain of hundreds of additions would overflow Spark's parser stack."""
    middle = len(terms) // 2
    return (
        f"({balanced_sum_sql(terms[:middle])} + {balanced_sum_sql(terms[middle:])})"
        if middle
        else f"({terms[0]})"
    )


def weighted_sum(terms: Sequence[str], weights: Sequence[float]) -> Column:
    """Sum SQL terms multiplied by constant weights.

    The sum is unrolled so that it benefits from code generation, whereas higher-order array functions are interpreted.
    """
    products = [
        f"({term}) * ({float(weight)!r}D)"
        for term, weight in zip(terms, weights, strict=True)
    ]
    return expr(balanced_sum_sql(products))


def window_mean(column: str, length: int) -> Column:
    """Compute the mean of an array column, offset by its first element so the result is exact for a constant window."""
    values = array_elements_sql(column, length)
    return expr(
        f"{values[0]} + {balanced_sum_sql([f'{value} - {values[0]}' for value in values])} / {length}"
    )


def decoder_input(
    values: Column | str, label_len: int, pred_len: int, fill_value: Column | float
) -> Column:
    """Build the decoder input: the last ``label_len`` known values followed by ``pred_len`` placeholders."""
    placeholders = array_repeat(lit(fill_value).cast("double"), pred_len)
    return (
        concat(F.slice(values, -label_len, label_len), placeholders)
        if label_len
        else placeholders
    )


def patch_starts(
    seq_len: int, patch_len: int, stride: int, pad_end: bool = True
) -> range:
    """Return the zero-based start index of each patch in a window."""
    if patch_len < 1 or stride < 1:
        raise ValueError("Patch length and stride must be positive.")
    length = seq_len + stride if pad_end else seq_len
    if length < patch_len:
        raise ValueError(
            f"A window of {seq_len} values is too short for one patch of {patch_len}."
        )
    return range(0, length - patch_len + 1, stride)


def make_patches(
    values: Column | str,
    seq_len: int,
    patch_len: int = 16,
    stride: int = 8,
    pad_end: bool = True,
) -> Column:
    """Split a window into overlapping patches. Padding repeats the latest value so that an extra patch covers it."""
    starts = patch_starts(seq_len, patch_len, stride, pad_end)
    padded = (
        concat(values, array_repeat(element_at(values, -1), stride))
        if pad_end
        else values
    )
    return array(*[F.slice(padded, start + 1, patch_len) for start in starts])
