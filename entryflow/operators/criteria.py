"""Search criteria: a map from dotted leaf path to a JSON value.

All pairs must hold; ``{}`` keeps every entry. A pair holds when the field
equals the value: strings exactly, numbers by value, booleans as such. Through
an array, at any depth, a pair holds when any element holds. A null field, or
a value of another kind than the field, never holds. An unknown path is an
error. The predicate is a plain Spark ``Column``, so Catalyst pushes the
top-level parts of it into the Parquet scan.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entryflow.functions.paths import leaf_fields, literal, quote_name

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class UnknownPathError(ValueError):
    """A criteria key names no leaf of the schema."""


def leaf_paths(schema: T.StructType) -> set[str]:
    return {node.dotted for node in leaf_fields(schema)}


def unknown_paths(schema: T.StructType, keys) -> list[str]:
    known = leaf_paths(schema)
    return [k for k in keys if k not in known]


def _equals(value: str, dtype: T.DataType, wanted: Any, depth: int) -> str:
    if isinstance(dtype, T.ArrayType):
        return _any_element(value, depth, lambda x: _equals(x, dtype.elementType, wanted, depth + 1))
    if isinstance(wanted, bool):
        comparable = isinstance(dtype, T.BooleanType)
    elif isinstance(wanted, (int, float)):
        comparable = isinstance(dtype, _NUMERIC)
    else:
        # No field equals null, a list or an object.
        comparable = isinstance(wanted, str) and isinstance(dtype, T.StringType)
    return f"{value} = {literal(wanted)}" if comparable else "false"


def _any_element(value: str, depth: int, holds: Callable[[str], str]) -> str:
    return f"exists({value}, element{depth} -> {holds(f'element{depth}')})"


def _path_condition(value: str, dtype: T.DataType, parts: list[str], wanted: Any, depth: int = 0) -> str:
    if isinstance(dtype, T.ArrayType):
        return _any_element(value, depth, lambda x: _path_condition(x, dtype.elementType, parts, wanted, depth + 1))
    if not parts:
        return _equals(value, dtype, wanted, depth)
    if not isinstance(dtype, T.StructType) or parts[0] not in dtype.fieldNames():
        raise UnknownPathError(".".join(parts))
    return _path_condition(f"{value}.{quote_name(parts[0])}", dtype[parts[0]].dataType, parts[1:], wanted, depth)


def criteria_condition(schema: T.StructType, criteria: Mapping[str, Any] | str) -> str:
    """``criteria_predicate`` as SQL text, which is quick to build for many criteria at once."""
    if isinstance(criteria, str):
        criteria = json.loads(criteria)
    if not isinstance(criteria, Mapping):
        raise ValueError("criteria must be a JSON object")
    missing = unknown_paths(schema, criteria.keys())
    if missing:
        raise UnknownPathError(f"unknown field path(s): {missing}")
    pairs = []
    for dotted, value in criteria.items():
        head, *rest = dotted.split(".")
        pairs.append(_path_condition(quote_name(head), schema[head].dataType, rest, value))
    return " AND ".join(pairs) or "true"


def criteria_predicate(schema: T.StructType, criteria: Mapping[str, Any] | str) -> Column:
    """A filter condition for a criteria map (or its JSON text).

    It may be null where a field is, which a filter takes as false; plain
    conditions reach the Parquet scan. To store it as a flag, wrap it in
    ``coalesce``.
    """
    return F.expr(criteria_condition(schema, criteria))


def filter_query(entries: DataFrame, criteria: Mapping[str, Any] | str | Column) -> DataFrame:
    """Keep the entries meeting ``criteria``.

    ``criteria`` is a map (or its JSON text) as described above, or a
    ``Column`` for ranges, sets, OR and NOT.
    """
    if isinstance(criteria, Column):
        return entries.where(criteria)
    return entries.where(criteria_predicate(entries.schema, criteria))


def criteria_columns(criteria: Mapping[str, Any] | None) -> set[str]:
    """Top-level columns a criteria map reads; used to prune before a shuffle."""
    return {k.split(".")[0] for k in (criteria or {})}
