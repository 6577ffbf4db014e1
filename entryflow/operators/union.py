"""UNION ALL BY NAME across tables whose schemas drift.

Fields align by name at every depth, and a field missing on one side is
null. Types widen: integer with float gives double, integers widen to the
wider integer, a field with no values (null type) takes the other side's
type, and any other conflict gives string, nested values as JSON text. The
target schema is computed over all inputs first and every input is cast to
it directly, so an integer stays ``3`` and a float stays ``3.0`` when the
target is string, whatever order the inputs come in. Duplicates are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entryflow.functions.columns import JSON_TEXT_OPTIONS
from entryflow.functions.paths import quote_name

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_RANK = {T.ByteType: 0, T.ShortType: 1, T.IntegerType: 2, T.LongType: 3}


def merge_types(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type both sides widen to (see module doc)."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return a if _RANK[type(a)] >= _RANK[type(b)] else b
    if isinstance(a, _INTEGRAL + _FRACTIONAL) and isinstance(b, _INTEGRAL + _FRACTIONAL):
        return T.DoubleType()
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merge_structs(a, b)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merge_types(a.elementType, b.elementType), True)
    return T.StringType()


def merge_structs(a: T.StructType, b: T.StructType) -> T.StructType:
    """Fields of ``a`` in order, then fields only ``b`` has; shared fields merged."""
    fields = []
    b_names = {f.name: f for f in b.fields}
    for f in a.fields:
        dtype = merge_types(f.dataType, b_names[f.name].dataType) if f.name in b_names else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    a_names = set(a.fieldNames())
    fields.extend(T.StructField(f.name, f.dataType, True) for f in b.fields if f.name not in a_names)
    return T.StructType(fields)


def cast_to(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast a value of type ``source`` to ``target`` under the union rules."""
    if source == target:
        return col
    if isinstance(source, T.NullType):
        return F.lit(None).cast(target)
    if isinstance(target, T.StringType):
        if isinstance(source, (T.StructType, T.ArrayType, T.MapType)):
            return F.to_json(col, JSON_TEXT_OPTIONS)
        return col.cast("string")
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        have = {f.name: f.dataType for f in source.fields}
        parts = [
            (cast_to(col.getField(f.name), have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in target.fields
        ]
        return F.when(col.isNotNull(), F.struct(*parts))
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        return F.transform(col, lambda x: cast_to(x, source.elementType, target.elementType))
    return col.cast(target)


def target_schema(schemas: Sequence[T.StructType]) -> T.StructType:
    if not schemas:
        raise ValueError("nothing to union")
    return reduce(merge_structs, schemas)


def align(df: DataFrame, target: T.StructType) -> DataFrame:
    """``df`` with exactly the target's columns, cast by the union rules."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in target.fields:
        if f.name in have:
            cols.append(cast_to(F.col(quote_name(f.name)), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL BY NAME of ``frames`` under one widened schema.

    Pass one frame per distinct schema rather than one per file: the plan
    grows with the number of frames, not with the data.
    """
    target = target_schema([f.schema for f in frames])
    aligned = [align(f, target) for f in frames]
    return reduce(lambda x, y: x.unionByName(y), aligned)
