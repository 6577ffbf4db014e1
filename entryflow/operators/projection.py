"""Field projection by dotted path patterns, and flattening to table columns.

Include and exclude patterns match whole dotted paths (``*`` matches any
characters, dots included; arrays add no path step). A match on a struct
covers its subtree. A leaf is kept when the include list is empty or an
include pattern matches it or an enclosing struct, and no exclude pattern
does; the key is always kept. Kept leaves are reassembled into their structs
in a single ``select``: a null struct stays null, field order is kept and a
struct left with no field is dropped. Because the projection is a plain
``select``, Catalyst prunes the Parquet read to the kept leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entryflow.functions.paths import matches_any, quote_name, walk_fields
from entryflow.schema import ENTRY_KEY


class FieldSelection:
    """Decides, for every field path of a schema, whether it is kept."""

    def __init__(
        self,
        include: Sequence[str] | None = None,
        exclude: Sequence[str] | None = None,
        always: Sequence[str] = (ENTRY_KEY,),
    ):
        self.include = [p for p in (include or [])]
        self.exclude = [p for p in (exclude or [])]
        self.always = set(always)

    def _hit(self, patterns: list[str], path: tuple[str, ...]) -> bool:
        return any(matches_any(patterns, ".".join(path[:i])) for i in range(1, len(path) + 1))

    def keeps_leaf(self, path: tuple[str, ...]) -> bool:
        if ".".join(path) in self.always:
            return True
        included = not self.include or self._hit(self.include, path)
        return included and not self._hit(self.exclude, path)

    def kept_leaves(self, schema: T.StructType) -> list[str]:
        """Dotted paths of the kept leaves, in schema order."""
        return [n.dotted for n in walk_fields(schema) if n.is_leaf and self.keeps_leaf(n.path)]

    def is_identity(self) -> bool:
        return not self.include and not self.exclude

    # -- column construction -------------------------------------------------

    def _build(self, col: Column, dtype: T.DataType, path: tuple[str, ...]) -> Column | None:
        if isinstance(dtype, T.StructType):
            parts: list[tuple[str, Column]] = []
            unchanged = True
            for field in dtype.fields:
                child = col.getField(field.name)
                built = self._build(child, field.dataType, path + (field.name,))
                if built is None:
                    unchanged = False
                    continue
                if built is not child:
                    unchanged = False
                parts.append((field.name, built))
            if not parts:
                return None
            if unchanged:
                return col
            return F.when(col.isNotNull(), F.struct(*[c.alias(n) for n, c in parts]))
        if isinstance(dtype, T.ArrayType) and _holds_struct(dtype):
            if not _any_kept(self, dtype.elementType, path):
                return None
            if _all_kept(self, dtype.elementType, path):
                return col
            return F.transform(col, lambda x: self._build(x, dtype.elementType, path))
        return col if self.keeps_leaf(path) else None

    def named_columns(self, schema: T.StructType) -> list[tuple[str, Column]]:
        """(name, column) for every top-level field that keeps something."""
        out = []
        for field in schema.fields:
            ref = F.col(quote_name(field.name))
            built = self._build(ref, field.dataType, (field.name,))
            if built is not None:
                out.append((field.name, built.alias(field.name) if built is not ref else ref))
        return out

    def columns(self, schema: T.StructType) -> list[Column]:
        return [c for _, c in self.named_columns(schema)]

    def flat_columns(self, schema: T.StructType) -> list[tuple[str, Column]]:
        """Kept struct leaves as flat columns named by dotted path.

        Equal to flattening the projected rows, without rebuilding the
        structs first: a cheaper plan when the output is flat anyway.
        Arrays of structs stay whole (with only their kept fields).
        """
        out: list[tuple[str, Column]] = []

        def visit(col: Column, dtype: T.DataType, path: tuple[str, ...]) -> None:
            if isinstance(dtype, T.StructType):
                for field in dtype.fields:
                    visit(col.getField(field.name), field.dataType, path + (field.name,))
                return
            built = self._build(col, dtype, path)
            if built is not None:
                out.append((".".join(path), built))

        for field in schema.fields:
            visit(F.col(quote_name(field.name)), field.dataType, (field.name,))
        return out


def _holds_struct(dtype: T.DataType) -> bool:
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return isinstance(dtype, T.StructType)


def _any_kept(sel: FieldSelection, dtype: T.DataType, path: tuple[str, ...]) -> bool:
    if isinstance(dtype, T.ArrayType):
        return _any_kept(sel, dtype.elementType, path)
    if isinstance(dtype, T.StructType):
        return any(_any_kept(sel, f.dataType, path + (f.name,)) for f in dtype.fields)
    return sel.keeps_leaf(path)


def _all_kept(sel: FieldSelection, dtype: T.DataType, path: tuple[str, ...]) -> bool:
    if isinstance(dtype, T.ArrayType):
        return _all_kept(sel, dtype.elementType, path)
    if isinstance(dtype, T.StructType):
        return all(_all_kept(sel, f.dataType, path + (f.name,)) for f in dtype.fields)
    return sel.keeps_leaf(path)


def project_fields(
    entries: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
    key: str = ENTRY_KEY,
) -> DataFrame:
    """Keep the fields selected by ``include`` and ``exclude`` (exclusion wins)."""
    sel = FieldSelection(include, exclude, always=(key,))
    if sel.is_identity():
        return entries
    return entries.select(*sel.columns(entries.schema))


def project_include(entries: DataFrame, include: Sequence[str], key: str = ENTRY_KEY) -> DataFrame:
    return project_fields(entries, include, None, key)


def project_exclude(
    entries: DataFrame,
    exclude: Sequence[str],
    include: Sequence[str] | None = None,
    key: str = ENTRY_KEY,
) -> DataFrame:
    return project_fields(entries, include, exclude, key)


def kept_leaf_paths(
    schema: T.StructType,
    include: Sequence[str] | None,
    exclude: Sequence[str] | None,
    key: str = ENTRY_KEY,
) -> list[str]:
    """The leaf fields an include/exclude pair keeps, in schema order."""
    return FieldSelection(include, exclude, always=(key,)).kept_leaves(schema)


def flatten_entries(entries: DataFrame) -> DataFrame:
    """One column per struct leaf, named by its dotted path, one row per entry.

    Arrays and maps stay whole, so arrays of structs are not exploded. A null
    struct gives nulls in all its leaf columns. A generated name that equals
    an existing top-level column name is an error.
    """
    cols: list[tuple[str, Column]] = []

    def visit(col: Column, dtype: T.DataType, name: str) -> None:
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                visit(col.getField(field.name), field.dataType, f"{name}.{field.name}")
        else:
            cols.append((name, col))

    for field in entries.schema.fields:
        visit(F.col(quote_name(field.name)), field.dataType, field.name)
    names = [n for n, _ in cols]
    clash = sorted({n for n in names if names.count(n) > 1})
    if clash:
        raise ValueError(f"flattened column name(s) collide with existing columns: {clash}")
    return entries.select(*[c.alias(n) for n, c in cols])
