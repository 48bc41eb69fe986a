"""Lookups that keep rows without a key from piling up in one task.

A left join shuffles every row by its join key.  Rows that take no part in
a lookup (a hit that sends no request) would all carry a NULL key, and NULL
keys hash to a single partition: with a large share of such rows, one task
would receive them all.  ``salted_lookup`` joins only the rows that ask, and
spreads the others over many partitions with a deterministic salt, so task
retries place every row where it was before.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of partitions-worth of spread given to rows that do not look up.
NULL_SPREAD = 4096


def _salt_columns(df: DataFrame) -> list[str]:
    keys = ["query_id", "page_start", "pos"]
    if all(k in df.columns for k in keys):
        return keys
    return [f.name for f in df.schema.fields if f.dataType.typeName() not in ("variant", "binary")]


def salted_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str], asks: Column) -> DataFrame:
    """``rows`` left-joined to ``table`` (one row per ``keys``) where ``asks``
    holds; other rows get NULL lookup columns and never share a partition.

    Returns the columns of ``rows`` followed by the non-key columns of
    ``table``.
    """
    keys = list(keys)
    # The first key is text that says whether a row asks: "=" and the key, or "-" and a salt that matches nothing.
    salt = F.pmod(F.xxhash64(*_salt_columns(rows)), F.lit(NULL_SPREAD))
    first = F.col(keys[0])
    left = rows.withColumn(f"_lk_{keys[0]}", F.when(asks & first.isNotNull(), F.concat(F.lit("="), first)).otherwise(F.concat(F.lit("-"), salt)))
    for k in keys[1:]:
        left = left.withColumn(f"_lk_{k}", F.when(asks, F.col(k)))
    right = table.select(
        F.concat(F.lit("="), first).alias(f"_rk_{keys[0]}"),
        *[F.col(k).alias(f"_rk_{k}") for k in keys[1:]],
        *[c for c in table.columns if c not in keys],
    )
    cond = reduce(and_, (F.col(f"_lk_{k}") == F.col(f"_rk_{k}") for k in keys))
    joined = left.join(right, cond, "left")
    return joined.drop(*[f"_lk_{k}" for k in keys], *[f"_rk_{k}" for k in keys])
