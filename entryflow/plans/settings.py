"""Export settings and the matches they select."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entryflow.operators.access import scope_condition
from entryflow.operators.criteria import criteria_condition
from entryflow.operators.paging import DEFAULT_MAX_ENTRIES, DEFAULT_PAGE_SIZE, latest_matching
from entryflow.operators.projection import FieldSelection
from entryflow.schema import ENTRY_KEY

OUTPUT_FILE_TYPES = ("parquet", "csv", "json")


@dataclass(frozen=True)
class ExportSettings:
    """One export: who asks, what matches, which fields, how it is written.

    Defaults follow the export action: scope ``visible``, pages of 1000,
    Parquet, zipped, a cap of 100,000 entries.
    """

    user_id: str | None
    upload_id: str | None = None
    owner: str = "visible"
    criteria: Mapping[str, Any] = field(default_factory=dict)
    include: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()
    page_size: int = DEFAULT_PAGE_SIZE
    max_entries: int | None = DEFAULT_MAX_ENTRIES
    output_file_type: str = "parquet"
    zip_output: bool = True

    @property
    def batch_file_type(self) -> str:
        """CSV exports stage their pages as Parquet."""
        return "parquet" if self.output_file_type == "csv" else self.output_file_type

    def user_input(self) -> dict:
        """The request as the manifest records it."""
        return {
            "upload_id": self.upload_id,
            "user_id": self.user_id,
            "search_settings": {
                "owner": self.owner,
                "page_size": self.page_size,
                "query": dict(self.criteria),
                "required_include": list(self.include),
                "required_exclude": list(self.exclude),
            },
            "output_settings": {
                "output_file_type": self.output_file_type,
                "zip_output": self.zip_output,
            },
        }


def standard_settings(user_id: str | None, upload_id: str | None = None, **overrides) -> ExportSettings:
    """The typical request: ELN samples visible to the user, result fields only."""
    base = dict(
        user_id=user_id,
        upload_id=upload_id,
        owner="visible",
        criteria={"entry_type": "ELNSample"},
        include=("results*", "data.results*"),
        exclude=("results.method.method_name",),
    )
    base.update(overrides)
    return ExportSettings(**base)


def match_condition(index: DataFrame, settings: ExportSettings) -> str:
    """Whether an entry is selected, as SQL text."""
    return f"{scope_condition(settings.owner, settings.user_id)} AND {criteria_condition(index.schema, settings.criteria)}"


def match_predicate(index: DataFrame, settings: ExportSettings) -> Column:
    return F.expr(match_condition(index, settings))


def output_columns(index: DataFrame, settings: ExportSettings, key: str = ENTRY_KEY) -> list[Column]:
    """The projected non-key columns of an export."""
    sel = FieldSelection(settings.include, settings.exclude, always=(key,))
    return [c for name, c in sel.named_columns(index.schema) if name != key]


def flat_output_columns(index: DataFrame, settings: ExportSettings, key: str = ENTRY_KEY) -> list[Column]:
    """The projected non-key leaves of an export as flat dotted-name columns."""
    sel = FieldSelection(settings.include, settings.exclude, always=(key,))
    return [c.alias(name) for name, c in sel.flat_columns(index.schema) if name != key]


def export_matches(index: DataFrame, settings: ExportSettings, key: str = ENTRY_KEY) -> DataFrame:
    """Current entries in scope and meeting the criteria, projected for output."""
    return latest_matching(index, match_predicate(index, settings), output_columns(index, settings, key), key)


def matching_keys(index: DataFrame, settings: ExportSettings, key: str = ENTRY_KEY) -> DataFrame:
    """Keys of the current entries selected by ``settings``; the narrowest shuffle."""
    return latest_matching(index, match_predicate(index, settings), [], key)
