"""Small general-purpose column helpers."""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, from_json, lit, when


def literal(value: object) -> Column:
    """Create a literal. Unlike ``lit``, this accepts dates before year 1000, e.g. from typos."""
    if type(value) is datetime.date:
        return lit(value.isoformat()).cast("date")
    return lit(value)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Create an array literal, sent to the JVM in one call. ``lit`` needs one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return explode(array(expression))


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, amount)), lit(0))
