"""Jobs over the entry index: snapshots, scopes, criteria, projection, paging.

Each job takes a session and the folder holding the repository tables, runs
one step of the export on the whole index, and returns its result as a
DataFrame whose leaf columns are named by dotted path with dots as
underscores. Parameters that a user would pass are taken from
``entryflow.plans.targets`` so the jobs run unattended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.functions.columns import leaf_view, stringify_nested
from entryflow.functions.paths import quote_name
from entryflow.operators import access, criteria, paging, projection, snapshot
from entryflow.plans.settings import ExportSettings, match_predicate, standard_settings
from entryflow.schema import ENTRY_KEY, VERSION_COLUMN
from entryflow.plans.targets import (
    DEMO_CRITERIA,
    DEMO_CURSOR,
    LATER_SNAPSHOT_TIME,
    SNAPSHOT_TIME,
    busiest_upload,
)
from entryflow.session import new_work_dir
from entryflow.sources.tables import read_table, scan_entries, table_path

STANDARD_CAP = paging.DEFAULT_MAX_ENTRIES
STANDARD_PAGE_SIZE = paging.DEFAULT_PAGE_SIZE


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entry_index")


def current_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared current-entries snapshot of this index (written on first use)."""
    return snapshot.shared_snapshot(spark, table_path(tables_dir, "entry_index"), _index(spark, tables_dir))


def selected_table(spark: SparkSession, tables_dir: str, settings: ExportSettings) -> DataFrame:
    """The current entries that an export selects, stored whole for the steps that read them.

    For jobs that need no other entry: of these only keys and versions move.
    """
    index = _index(spark, tables_dir)
    others = [F.col(quote_name(c)) for c in index.columns if c != ENTRY_KEY]
    selected = paging.latest_matching(index, match_predicate(index, settings), others)
    return snapshot.read_snapshot(spark, snapshot.write_snapshot(selected, new_work_dir(spark, "selected")))


def standard_request(spark: SparkSession, tables_dir: str, **overrides):
    """The standard export request for the busiest upload and its author."""
    target = busiest_upload(_index(spark, tables_dir), read_table(spark, tables_dir, "uploads"))
    return standard_settings(target.user_id, target.upload_id, **overrides)


# -- snapshots -----------------------------------------------------------------


def scan_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored index row, read with the declared nested schema."""
    return leaf_view(scan_entries(spark, os.path.join(tables_dir, "entry_index.parquet")))


def current_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current-state snapshot as the table later jobs read; return it read back."""
    return leaf_view(current_table(spark, tables_dir))


def entries_as_of_job(spark: SparkSession, tables_dir: str, at: str = SNAPSHOT_TIME) -> DataFrame:
    """The state of every entry as the index held it at a fixed time."""
    return leaf_view(snapshot.entries_as_of(_index(spark, tables_dir), at))


# -- scopes and criteria -------------------------------------------------------


def filter_owner_job(spark: SparkSession, tables_dir: str, scope: str = "visible") -> DataFrame:
    """Keys of the current entries in one scope for the target user."""
    settings = standard_request(spark, tables_dir)
    current = current_table(spark, tables_dir)
    return access.filter_owner(current, settings.user_id, scope).select("entry_id")


def owner_scope_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every account, the size of the export each scope would give."""
    cols = ["entry_id", "main_author", "viewers", "published", "with_embargo"]
    current = current_table(spark, tables_dir).select(*cols)
    return access.owner_scope_counts(current, read_table(spark, tables_dir, "accounts"))


def filter_query_job(spark: SparkSession, tables_dir: str, crit: dict | None = None) -> DataFrame:
    """Keys of the current entries meeting criteria on nested fields and arrays."""
    current = current_table(spark, tables_dir)
    return criteria.filter_query(current, crit or DEMO_CRITERIA).select("entry_id")


# -- projection ----------------------------------------------------------------


def _projected_current(index: DataFrame, include, exclude) -> DataFrame:
    """Current entries with only the selected fields, reduced from the index.

    The projection runs before the reduction to the latest row, so only kept
    fields are shuffled; the version column rides along when it is dropped.
    """
    named = projection.FieldSelection(include, exclude).named_columns(index.schema)
    names = [n for n, _ in named]
    extra = [] if VERSION_COLUMN in names else [F.col(VERSION_COLUMN)]
    current = snapshot.current_entries(index.select(*[c for _, c in named], *extra))
    return current.select(*[F.col(quote_name(n)) for n in names])


def project_include_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entries with only results and data.results_score kept."""
    current = current_table(spark, tables_dir)
    return leaf_view(projection.project_include(current, ["results*", "data.results*"]))


def project_exclude_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entries without results.method.method_name."""
    current = current_table(spark, tables_dir)
    return leaf_view(projection.project_exclude(current, ["results.method.method_name"]))


def flatten_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entries as one column per struct leaf, arrays whole."""
    return leaf_view(projection.flatten_entries(current_table(spark, tables_dir)))


def stringify_nested_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened current entries with every nested column as JSON text."""
    text = stringify_nested(projection.flatten_entries(current_table(spark, tables_dir)))
    return text.select(*[F.col(quote_name(c)).alias(c.replace(".", "_")) for c in text.columns])


# -- counting and paging -------------------------------------------------------


def _standard_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_table(spark, tables_dir)
    return current.where(match_predicate(current, standard_request(spark, tables_dir))).select("entry_id")


def count_available_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of matches of the standard request before any cap."""
    n = _standard_keys(spark, tables_dir).count()
    return spark.createDataFrame([(n,)], "num_entries_available bigint")


def approx_count_available_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick estimate of the matches: a filtered count over the snapshot table."""
    n = _standard_keys(spark, tables_dir).count()
    return spark.createDataFrame([(float(n),)], "estimate double")


def _ranked_keys(spark: SparkSession, tables_dir: str) -> paging.RankedMatches:
    return paging.rank_by_key(_standard_keys(spark, tables_dir))


def limit_export_job(spark: SparkSession, tables_dir: str, cap: int = STANDARD_CAP) -> DataFrame:
    """The first matches up to the cap, with their rank."""
    return paging.limit_export(_ranked_keys(spark, tables_dir), cap).select("entry_id", "rank")


def assign_pages_job(
    spark: SparkSession, tables_dir: str, page_size: int = STANDARD_PAGE_SIZE, cap: int = STANDARD_CAP
) -> DataFrame:
    """The capped matches split into numbered pages."""
    return paging.assign_pages(_ranked_keys(spark, tables_dir), page_size, cap).select("entry_id", "rank", "page")


def page_after_job(spark: SparkSession, tables_dir: str, cursor: str | None = DEMO_CURSOR) -> DataFrame:
    """The next page of matches after a cursor."""
    return paging.page_after(_standard_keys(spark, tables_dir), cursor, STANDARD_PAGE_SIZE).select(
        "entry_id", F.col("rank").cast("int").alias("rank")
    )


def page_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: rows exported, rows available and the next cursor."""
    return paging.page_stats(_ranked_keys(spark, tables_dir), STANDARD_PAGE_SIZE, STANDARD_CAP)


def export_summary_job(spark: SparkSession, tables_dir: str, cap: int = STANDARD_CAP) -> DataFrame:
    """The manifest's totals for the standard request."""
    s = paging.export_summary(_standard_keys(spark, tables_dir).count(), cap)
    return spark.createDataFrame(
        [(s["num_entries_exported"], s["num_entries_available"], s["reached_max_entries_limit"])],
        "num_entries_exported bigint, num_entries_available bigint, reached_max_entries_limit boolean",
    )


def page_cursor_walk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages the cursor loop writes, computed at once."""
    return paging.page_cursor_walk(_ranked_keys(spark, tables_dir), STANDARD_PAGE_SIZE, STANDARD_CAP)


def approx_page_boundaries_job(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Keys that split the matches into k nearly equal ranges for parallel writing."""
    return paging.approx_page_boundaries(_standard_keys(spark, tables_dir), k)


def export_changes_since_job(
    spark: SparkSession, tables_dir: str, since: str = SNAPSHOT_TIME, until: str = LATER_SNAPSHOT_TIME
) -> DataFrame:
    """Entries that entered, changed in or left the standard export between two times.

    This is what an incremental refresh of an earlier export has to write.
    """
    index = _index(spark, tables_dir)
    return snapshot.changes_between(index, match_predicate(index, standard_request(spark, tables_dir)), since, until)
