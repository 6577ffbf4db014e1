"""Entry jobs against their SQL statements, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from entryflow.plans import entry_jobs as jobs
from entryflow.plans import entry_sql as sql
from tests.oracle import assert_same

CASES = [
    ("scan_entries", jobs.scan_entries_job, sql.SCAN_ENTRIES_SQL, set()),
    ("current_entries", jobs.current_entries_job, sql.CURRENT_ENTRIES_SQL, set()),
    ("entries_as_of", jobs.entries_as_of_job, sql.ENTRIES_AS_OF_SQL, set()),
    ("filter_owner", jobs.filter_owner_job, sql.FILTER_OWNER_SQL, set()),
    ("owner_scope_counts", jobs.owner_scope_counts_job, sql.OWNER_SCOPE_COUNTS_SQL, set()),
    ("filter_query", jobs.filter_query_job, sql.FILTER_QUERY_SQL, set()),
    ("project_include", jobs.project_include_job, sql.PROJECT_INCLUDE_SQL, set()),
    ("project_exclude", jobs.project_exclude_job, sql.PROJECT_EXCLUDE_SQL, set()),
    ("flatten_entries", jobs.flatten_entries_job, sql.FLATTEN_ENTRIES_SQL, set()),
    (
        "stringify_nested",
        jobs.stringify_nested_job,
        sql.STRINGIFY_NESTED_SQL,
        {
            "viewers", "writers", "datasets", "results_material_elements",
            "results_properties_available_properties", "results_properties_electronic_band_gap",
            "data_tags", "data_components",
        },
    ),
    ("count_available", jobs.count_available_job, sql.COUNT_AVAILABLE_SQL, set()),
    ("limit_export", jobs.limit_export_job, sql.LIMIT_EXPORT_SQL, set()),
    ("assign_pages", jobs.assign_pages_job, sql.ASSIGN_PAGES_SQL, set()),
    ("page_after", jobs.page_after_job, sql.PAGE_AFTER_SQL, set()),
    ("page_stats", jobs.page_stats_job, sql.PAGE_STATS_SQL, set()),
    ("export_summary", jobs.export_summary_job, sql.EXPORT_SUMMARY_SQL, set()),
    ("page_cursor_walk", jobs.page_cursor_walk_job, sql.PAGE_CURSOR_WALK_SQL, set()),
    ("export_changes_since", jobs.export_changes_since_job, sql.EXPORT_CHANGES_SINCE_SQL, set()),
]


@pytest.mark.parametrize("name,job,statement,json_cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, name, job, statement, json_cols):
    assert_same(job(spark, sf001), duck001, statement, json_cols)


def test_json_lines_copy_reads_the_same(spark, sf001):
    import os

    from entryflow.session import new_work_dir
    from entryflow.sources.tables import scan_entries, write_entries_json
    from tests.oracle import rows_of, spark_records

    parquet = scan_entries(spark, os.path.join(sf001, "entry_index.parquet"))
    folder = write_entries_json(parquet, new_work_dir(spark, "entries_json"))
    back = scan_entries(spark, folder, fmt="json")
    assert rows_of(back.columns, spark_records(back)) == rows_of(parquet.columns, spark_records(parquet))
