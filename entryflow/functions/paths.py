"""Dotted field paths over nested schemas.

A path names a field by the chain of struct fields leading to it. Arrays add
no step: ``data.components.lot`` names the ``lot`` field of every element of
the ``data.components`` array. Paths are held as tuples and joined with dots
only for matching and naming.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import types as T


def element_struct(dtype: T.DataType) -> T.StructType | None:
    """The struct reached through any number of array levels, if there is one."""
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return dtype if isinstance(dtype, T.StructType) else None


def is_container(dtype: T.DataType) -> bool:
    """Structs and arrays of structs hold named fields; everything else is a leaf."""
    return element_struct(dtype) is not None


@dataclass(frozen=True)
class FieldNode:
    path: tuple[str, ...]
    dtype: T.DataType

    @property
    def dotted(self) -> str:
        return ".".join(self.path)

    @property
    def is_leaf(self) -> bool:
        return not is_container(self.dtype)


def walk_fields(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[FieldNode]:
    """Every field path of a schema, containers before their children, in schema order."""
    out: list[FieldNode] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        out.append(FieldNode(path, field.dataType))
        inner = element_struct(field.dataType)
        if inner is not None:
            out.extend(walk_fields(inner, path))
    return out


def leaf_fields(schema: T.StructType) -> list[FieldNode]:
    """The leaves of a schema: fields that are neither structs nor arrays of structs."""
    return [node for node in walk_fields(schema) if node.is_leaf]


def resolve_path(schema: T.StructType, dotted: str) -> FieldNode | None:
    """The field a dotted path names, or None when no field has that path."""
    for node in walk_fields(schema):
        if node.dotted == dotted:
            return node
    return None


@lru_cache(maxsize=4096)
def pattern_regex(pattern: str) -> re.Pattern[str]:
    """A field pattern as a regular expression over the whole dotted path.

    ``*`` matches any run of characters, dots included; everything else is
    literal.
    """
    return re.compile("".join(".*" if part == "*" else re.escape(part) for part in re.split(r"(\*)", pattern)), re.DOTALL)


def matches_any(patterns: list[str], dotted: str) -> bool:
    return any(pattern_regex(p).fullmatch(dotted) for p in patterns)


def quote_path(path: tuple[str, ...] | str) -> str:
    """A column reference with every part back-quoted, safe for dots in names."""
    parts = (path,) if isinstance(path, str) else path
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def quote_name(name: str) -> str:
    """A single column name that may itself contain dots."""
    return "`" + name.replace("`", "``") + "`"


_PLAIN_TEXT = re.compile(r"[\w ./:-]*", re.ASCII)


def literal(value: str | bool | int | float | None) -> str:
    """A value as Spark SQL text.

    Text with quotes, escapes or other letters is given by its bytes, so no
    setting of the SQL parser changes it.
    """
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    if isinstance(value, int):
        return str(value)
    return f"'{value}'" if _PLAIN_TEXT.fullmatch(value) else f"CAST(X'{value.encode().hex()}' AS STRING)"
