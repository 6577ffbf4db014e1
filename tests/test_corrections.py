"""Awkward names, values, zones and empty results, and filters that reach the scan."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from entryflow.operators import access, bundles, criteria, paging, requests
from entryflow.plans.settings import match_predicate, standard_settings
from entryflow.session import new_work_dir
from entryflow.sinks import files as sink
from entryflow.sinks import fs
from entryflow.sources.tables import read_table


def test_unrelated_file_names_do_not_stop_a_claim(spark):
    listed = [("u", "scans(20240101123456789012345).zip"), ("u", "run.zip"), ("u", "run(99999999999999999999999).zip")]
    files = spark.createDataFrame(listed, "upload_id string, path string")
    claims = spark.createDataFrame([(1, "u", "run", True, 0), (2, "u", "run", True, 1)],
                                   "request_id long, upload_id string, base string, zipped boolean, submitted_at int")
    assert dict(bundles.claim_names(claims, files).collect()) == {1: "run(1).zip", 2: "run(2).zip"}


def test_bundle_names_are_utc_in_any_session(spark):
    times = spark.sql("SELECT timestamp_micros(id) AS t FROM VALUES (1710052200000000L), (1710052200120000L) AS v(id)")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 06:30 and 02:30 of that night: the second hour is missing in New York.
        names = [r[0] for r in times.select(bundles.bundle_base(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert names == ["export_entries_2024-03-10T06-30-00+00-00", "export_entries_2024-03-10T06-30-00.120000+00-00"]


def test_quotes_before_a_final_line_break_stay_inside(spark):
    texts = spark.createDataFrame([("\"a'\n",), ("'a'",), ("''a\"\n\"",)], "t string")
    assert [r[0] for r in texts.select(requests.clean_text(F.col("t"))).collect()] == ["a", "a", "a\"\n"]


@pytest.mark.parametrize("value", [{"any": ["x"]}, ["x"], None])
def test_objects_and_lists_equal_no_field(spark, value):
    rows = spark.createDataFrame([("x",), (None,)], "entry_type string")
    assert criteria.filter_query(rows, {"entry_type": value}).count() == 0


def pushed_filters(spark, frame) -> str:
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "9999")
    try:
        plan = frame._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    return re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)


def test_filters_reach_the_scan(spark, sf0001):
    index = read_table(spark, sf0001, "entry_index")
    assert "entry_type" in pushed_filters(spark, index.where(match_predicate(index, standard_settings("someone"))))
    assert "published" in pushed_filters(spark, access.filter_owner(index, None, "public"))


@pytest.mark.parametrize("n", [0, 1000, 300_000])
def test_boundaries_are_within_a_hundredth(spark, n):
    keys = spark.range(n).select(F.format_string("%09d", "id").alias("entry_id"))
    rows = paging.approx_page_boundaries(keys, 20).collect()
    assert len(rows) == (19 if n else 0)
    assert all(abs(int(r["entry_id"]) + 1 - r["boundary_no"] * n / 20) <= n / 100 for r in rows)


def test_pages_of_no_match_read_back_empty(spark):
    pages = spark.createDataFrame([], "page long, rank long, entry_id string")
    out = new_work_dir(spark, "no-pages")
    sink.write_parquet_batches(pages.drop("rank"), out)
    assert sink.read_parquet_batches(spark, out, pages.drop("rank").schema).count() == 0
    out = new_work_dir(spark, "no-pages")
    sink.write_json_batches(pages, out)
    assert sink.read_json_batches(spark, out).count() == 0


@pytest.mark.parametrize("n", [0, 2, 200_000])
def test_every_json_shard_is_one_array(spark, n):
    rows = spark.range(n).select(F.format_string("%09d", "id").alias("entry_id"))
    path = sink.write_dataset(rows, "json", new_work_dir(spark, "shards"), num_files=4)
    arrays = [json.loads(fs.read_text(spark, file)) for file in fs.list_files(spark, path)]
    assert [int(row["entry_id"]) for array in arrays for row in array] == list(range(n))


def test_refused_rows_are_kept_in_a_table(spark):
    kept = sink.set_aside(spark.createDataFrame([(1, "bad_owner")], "request_id long, reason string"), "requests")
    assert [tuple(r) for r in kept.collect()] == [(1, "bad_owner")]
    assert "quarantine-requests" in kept.inputFiles()[0]
