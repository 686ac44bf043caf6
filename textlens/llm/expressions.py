"""Column expressions on texts, lines and arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per array element."""
    return transform(array(value), body)[0]


def array_or_empty(array_col: str) -> Column:
    """Return the array column with nulls replaced by empty arrays."""
    return coalesce(col(array_col), array())


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Empty text yields one empty line."""
    return split(text, "\n")


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the given zero-based ``positions`` from ``text``."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining_positions, lambda i: lines[i]), "\n")

    return when(
        size(positions) > 0, let(split_lines(text), join_remaining_lines)
    ).otherwise(text)
