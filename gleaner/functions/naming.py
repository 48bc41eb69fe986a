"""Download URLs, stored file names and destination paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name used when a hit has neither a file id nor a name.
DEFAULT_FILE_NAME = "unknown.qdpx"
# Placeholder the client language prints for a missing name next to an id.
MISSING_NAME_TEXT = "None"
# Path of a repository's file-access endpoint, followed by the file id.
ACCESS_PATH = "/api/access/datafile/"


def access_url_expr(url: Column, base_url: Column, file_id: Column) -> Column:
    """The hit's own url, else the repository's access URL for its file id, else NULL.

    ``url`` and ``file_id`` are already normalised: falsy values are NULL.
    Strings are joined exactly, with no escaping.
    """
    return F.coalesce(url, F.concat(base_url, F.lit(ACCESS_PATH), file_id))


def file_name_expr(file_id: Column, name: Column) -> Column:
    """``{file_id}_{name}`` with an id (a missing name prints as ``None``),
    else a non-empty name, else the default name."""
    return (
        F.when(file_id.isNotNull(), F.concat(file_id, F.lit("_"), F.coalesce(name, F.lit(MISSING_NAME_TEXT))))
        .when(name.isNotNull() & (name != F.lit("")), name)
        .otherwise(F.lit(DEFAULT_FILE_NAME))
    )


def dest_path_expr(out_dir: Column, file_name: Column) -> Column:
    """``out_dir`` joined to the file name with exactly one ``/`` added if needed."""
    sep = F.when(out_dir.endswith("/"), F.lit("")).otherwise(F.lit("/"))
    return F.concat(out_dir, sep, file_name)


def unsafe_name_expr(file_name: Column) -> Column:
    """A name that would leave its folder: ``.``, ``..``, or one holding ``/``, ``\\`` or NUL."""
    return (
        file_name.isin(".", "..")
        | file_name.contains("/")
        | file_name.contains("\\")
        | file_name.contains("\x00")
    )
