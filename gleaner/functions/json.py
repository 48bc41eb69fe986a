"""Loose-JSON helpers over Spark variants.

Search services answer with loosely typed JSON: an id may be a number or a
string, a flag may be ``true``, ``1`` or ``"false"``.  The harvester follows
the truthiness of the HTTP client's language, in which a value is *falsy*
when it is absent, ``null``, ``false``, a numeric zero, ``""``, ``[]`` or
``{}``; every other value, including the strings ``"0"`` and ``"false"``, is
truthy.  Variants keep the JSON type, which a typed ``from_json`` would lose
(it cannot tell ``0`` from ``"0"``).

All helpers take a variant column in which SQL NULL means "key absent" and a
variant null means JSON ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON texts of the falsy values that are not numbers.
FALSY_TEXTS = ["null", "false", '""', "[]", "{}"]

# Numbers in fields whose text counts as it was sent.  Zeros stay numbers where
# truth is asked for, and so do integers of up to 29 digits, which variants keep exactly.
# Nothing that one part of the pattern took could be left to the next, so none gives back ("+" after a quantifier).
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)|-?[1-9][0-9]{29,}+"
_TEXT_FIELDS = (
    r'("(?:size_in_bytes"\s*+:\s*+|(?:file_id|url|dataset_persistent_id)"\s*+:\s*+(?=-?[0-9.]*[1-9])))'
    rf"({_NUMBER})(?=\s*+[,}}])"
)


def keep_number_text(body: Column) -> Column:
    """``body`` with the numbers of id, URL and size fields in quotes where
    parsing would change how they are written (``6.50``, ``1E2``)."""
    return F.regexp_replace(body, F.lit(_TEXT_FIELDS), F.lit('$1"$2"'))


def variant_at(v: Column | str, path: str) -> Column:
    """The variant at ``path`` (e.g. ``"$.data.items"``); SQL NULL if absent."""
    return F.try_variant_get(v, path, "variant")


def json_text(v: Column | str) -> Column:
    """Compact JSON text of a variant (``"abc"`` keeps its quotes)."""
    return F.to_json(v if isinstance(v, Column) else F.col(v))


def is_json_object(v: Column | str) -> Column:
    """True when the variant holds a JSON object; NULL input gives false."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def is_json_array(v: Column | str) -> Column:
    """True when the variant holds a JSON array; NULL input gives false."""
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit(False))


def is_json_number(v: Column | str) -> Column:
    """True when the variant holds a JSON number (not a numeric string)."""
    first = F.substring(json_text(v), 1, 1)
    return F.coalesce(first.rlike("^[-0-9]$"), F.lit(False))


def truthy(v: Column | str) -> Column:
    """Truthiness of a JSON value as the client language defines it; never NULL."""
    text = json_text(v)
    # Only numbers begin with these two signs, and so does every zero.
    number_zero = F.substring(text, 1, 1).isin("0", "-") & (F.try_variant_get(v, "$", "double") == F.lit(0.0))
    falsy = text.isNull() | text.isin(FALSY_TEXTS) | F.coalesce(number_zero, F.lit(False))
    return ~falsy


def truthy_text(v: Column | str) -> Column:
    """The value as text when truthy, else NULL.

    Strings come back unchanged (no trimming or case change); numbers give
    their JSON text (``6`` gives ``"6"``); other types Spark's text form.
    """
    return F.when(truthy(v), F.try_variant_get(v, "$", "string"))


def json_string(v: Column | str) -> Column:
    """The value of a JSON string, also when empty; NULL for every other type."""
    return F.when(F.startswith(json_text(v), F.lit('"')), F.try_variant_get(v, "$", "string"))
