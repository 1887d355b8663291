"""Text column helpers built from native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split a text into words, preserving order. A null text gives an empty array."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def lines(text: Column | str) -> Column:
    return split(text, "\n")


def in_fold(doc_id: Column | str, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id's decimal string modulo ``num_folds`` equals ``fold``. False for a null id."""
    id_string = (col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return (crc32(id_string.cast("binary")) % num_folds).eqNullSafe(fold)
