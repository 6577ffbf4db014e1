"""Physical plans: pruning and pushdown reach the scan; no Python or single-partition steps."""

from __future__ import annotations

from entryflow.operators import paging, snapshot
from entryflow.plans.entry_jobs import _projected_current, standard_request
from entryflow.plans.settings import export_matches, matching_keys
from entryflow.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_read_schema(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    text = df._jdf.queryExecution().sparkPlan().toString()
    start = text.index("ReadSchema: ")
    return text[start : text.index("\n", start) if "\n" in text[start:] else len(text)]


def test_projection_prunes_nested_fields(spark, sf001):
    index = read_table(spark, sf001, "entry_index")
    df = _projected_current(index, ["results*", "data.results*"], [])
    schema = scan_read_schema(df)
    assert "results_score" in schema
    assert "description" not in schema and "components" not in schema and "viewers" not in schema


def test_export_reads_only_needed_leaves(spark, sf001):
    index = read_table(spark, sf001, "entry_index")
    df = export_matches(index, standard_request(spark, sf001))
    schema = scan_read_schema(df)
    assert "method_name" not in schema
    assert "description" not in schema and "mainfile" not in schema


def test_snapshot_time_is_pushed_to_the_scan(spark, sf001):
    index = read_table(spark, sf001, "entry_index")
    text = plan_text(snapshot.entries_as_of(index, "2022-01-01 00:00:00"))
    assert "PushedFilters: [IsNotNull(last_processing_time), LessThanOrEqual(last_processing_time" in text


def test_export_plan_stays_in_the_jvm(spark, sf001):
    index = read_table(spark, sf001, "entry_index")
    text = plan_text(export_matches(index, standard_request(spark, sf001)))
    for python_step in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_step not in text


def test_latest_rows_combine_before_the_shuffle(spark, sf001):
    index = read_table(spark, sf001, "entry_index")
    text = plan_text(snapshot.current_entries(index))
    assert "partial_max_by" in text


def test_rank_has_no_single_partition_step(spark, sf001):
    index = read_table(spark, sf001, "entry_index")
    ranked = paging.rank_by_key(matching_keys(index, standard_request(spark, sf001)))
    text = plan_text(ranked.df)
    assert "SinglePartition" not in text
    assert "BroadcastHashJoin" in text
