"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, as a Java character class.
SPACE = r"[ \t-\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row, however often
    the body and its lambdas refer to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def window_hashes(words: Column, size: int) -> Column:
    """A hash of every run of ``size`` words, by start position."""
    count = F.size(words) - (size - 1)
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size))))
    return F.when(count > 0, F.slice(hashes, 1, F.greatest(count, F.lit(1)))).otherwise(F.array().cast("array<bigint>"))


def constant_array(values: Iterable, element: str) -> Column:
    """A literal array; given as one string, since thousands of literals are slow to plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{element}>")


def free_name(table: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as it takes to differ from all columns of ``table``."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
