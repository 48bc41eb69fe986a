"""Output schemas: select and cast a result to its published columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shaped(df: DataFrame, ddl: str) -> DataFrame:
    """``df`` restricted to the columns of ``ddl`` ("name type, ..."), in
    that order and cast to those types."""
    cols = []
    depth, part, parts = 0, "", []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(part)
            part = ""
        else:
            part += ch
    parts.append(part)
    for item in parts:
        name, type_name = item.strip().split(" ", 1)
        cols.append(F.col(name).cast(type_name.strip()).alias(name))
    return df.select(*cols)
