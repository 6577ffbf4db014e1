"""Column builders shared by the operators: leaf views and JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entryflow.functions.paths import quote_name


def _leaf_columns(name: str, dtype: T.DataType, value: Column) -> list[Column]:
    """Leaf columns below one value, named from ``name`` by underscores."""
    if isinstance(dtype, T.StructType):
        out: list[Column] = []
        for field in dtype.fields:
            out.extend(_leaf_columns(f"{name}_{field.name}", field.dataType, value.getField(field.name)))
        return out
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        out = []
        for field in dtype.elementType.fields:
            # One list per field of the element struct, in list order.
            per_field = F.transform(value, _field_getter(field.name))
            if _has_struct(field.dataType):
                out.extend(_leaf_columns(f"{name}_{field.name}", T.ArrayType(field.dataType), per_field))
            else:
                out.append(per_field.alias(f"{name}_{field.name}"))
        return out
    return [value.alias(name)]


def _field_getter(name: str):
    return lambda x: x.getField(name)


def _has_struct(dtype: T.DataType) -> bool:
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return isinstance(dtype, T.StructType)


def leaf_view(df: DataFrame) -> DataFrame:
    """Present a nested or dotted-name table as one column per leaf.

    Each leaf is named by its dotted path with dots as underscores. A list of
    structs becomes one list per field, in list order; a null struct gives
    null leaves. This is the layout used to compare results as flat tables.
    """
    cols: list[Column] = []
    for field in df.schema.fields:
        cols.extend(_leaf_columns(field.name.replace(".", "_"), field.dataType, F.col(quote_name(field.name))))
    return df.select(*cols)


def is_nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ArrayType, T.StructType, T.MapType))


# Timestamps in JSON text keep microseconds and the UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Nested values are written with every field present, nulls included.
JSON_TEXT_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT}


def json_text(col: Column) -> Column:
    """Compact JSON text of a nested value; a null value stays null."""
    return F.to_json(col, JSON_TEXT_OPTIONS)


def stringify_nested(df: DataFrame) -> DataFrame:
    """Replace every array, struct or map column with its JSON text.

    Field names and order, array order and null fields are kept; a null value
    stays null rather than the text ``null``; other columns are unchanged. The
    conversion runs in the JVM inside whole-stage code generation.
    """
    cols = []
    for field in df.schema.fields:
        ref = F.col(quote_name(field.name))
        cols.append(json_text(ref).alias(field.name) if is_nested(field.dataType) else ref)
    return df.select(*cols)
