"""Export jobs: published data read back against SQL, plus bundle layout checks."""

from __future__ import annotations

import json
import os
import zipfile

import pytest

from entryflow.plans import export as ex
from entryflow.plans import export_jobs as jobs
from entryflow.plans import export_sql as sql
from entryflow.sinks.fs import local_path
from tests.oracle import assert_same

CSV_JSON_COLUMNS = {
    "results_material_elements",
    "results_properties_available_properties",
    "results_properties_electronic_band_gap",
}

CASES = [
    ("export_parquet_zip", jobs.export_parquet_zip_job, sql.EXPORT_ROWS_SQL, set()),
    ("export_parquet_directory", jobs.export_parquet_directory_job, sql.EXPORT_ROWS_SQL, set()),
    ("export_csv_bundle", jobs.export_csv_bundle_job, sql.EXPORT_CSV_ROWS_SQL, CSV_JSON_COLUMNS),
    ("export_json_bundle", jobs.export_json_bundle_job, sql.EXPORT_ROWS_SQL, set()),
    ("export_full_corpus", jobs.export_full_corpus_job, sql.EXPORT_FULL_CORPUS_SQL, set()),
    ("write_parquet_batches", jobs.write_parquet_batches_job, sql.EXPORT_PAGES_SQL, set()),
    ("write_json_batches", jobs.write_json_batches_job, sql.EXPORT_PAGE_POSITIONS_SQL, set()),
    ("write_csv", jobs.write_csv_job, sql.EXPORT_CSV_ROWS_SQL, CSV_JSON_COLUMNS),
    ("merge_parquet", jobs.merge_parquet_job, sql.EXPORT_ROWS_SQL, set()),
    ("merge_csv", jobs.merge_csv_job, sql.EXPORT_CSV_ROWS_SQL, CSV_JSON_COLUMNS),
]


@pytest.mark.parametrize("name,job,statement,json_cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, name, job, statement, json_cols):
    assert_same(job(spark, sf001), duck001, statement, json_cols)


def test_zip_bundle_layout(spark, sf001):
    bundle = jobs.publish_standard(spark, sf001, zip_output=True)
    assert bundle.name.startswith("export_entries_") and bundle.name.endswith(".zip")
    assert ":" not in bundle.name
    with zipfile.ZipFile(local_path(bundle.path)) as zf:
        infos = zf.infolist()
        assert sorted(i.filename for i in infos) == ["data.parquet", "metadata.json"]
        assert all(i.compress_type == zipfile.ZIP_DEFLATED for i in infos)
        manifest = json.loads(zf.read("metadata.json"))
    assert set(manifest) >= {"note", "data", "schema"}
    assert manifest["data"]["error_info"] is None
    assert manifest["data"]["num_entries_exported"] == manifest["data"]["num_entries_available"]


def test_merged_parquet_codec_is_zstd(spark, sf001):
    import pyarrow.parquet as pq

    bundle = jobs.publish_standard(spark, sf001, zip_output=False)
    meta = pq.ParquetFile(local_path(bundle.data_path)).metadata
    codecs = {meta.row_group(0).column(i).compression for i in range(meta.num_columns)}
    assert codecs == {"ZSTD"}


def test_publishing_twice_keeps_both(spark, sf001):
    from datetime import datetime, timezone

    from entryflow.plans.entry_jobs import standard_request
    from entryflow.sources.tables import read_table

    settings = standard_request(spark, sf001, zip_output=False)
    upload = jobs._upload_dir(spark, settings.upload_id)
    start = datetime(2030, 1, 2, 3, 4, 5, 600000, tzinfo=timezone.utc)
    index = read_table(spark, sf001, "entry_index")
    first = ex.publish_export(spark, index, settings, upload, start_time=start)
    second = ex.publish_export(spark, index, settings, upload, start_time=start)
    assert first.name == "export_entries_2030-01-02T03-04-05.600000+00-00"
    assert second.name == first.name + "(1)"
    assert sorted(os.listdir(local_path(upload))) == sorted([first.name, second.name])
    for b in (first, second):
        assert sorted(os.listdir(local_path(b.path))) == ["data.parquet", "metadata.json"]


def test_failure_publishes_error_bundle(spark, sf001):
    from entryflow.plans.entry_jobs import standard_request
    from entryflow.sources.tables import read_table

    settings = standard_request(spark, sf001, zip_output=True, criteria={"no.such.field": 1})
    upload = jobs._upload_dir(spark, settings.upload_id)
    with pytest.raises(ex.ExportFailed) as info:
        ex.publish_export(spark, read_table(spark, sf001, "entry_index"), settings, upload)
    bundle = info.value.bundle
    assert bundle.name == "export_entries_error.zip"
    with zipfile.ZipFile(local_path(bundle.path)) as zf:
        assert zf.namelist() == ["metadata.json"]
        data = json.loads(zf.read("metadata.json"))["data"]
    assert data["error_info"] and data["num_entries_exported"] == 0
    assert os.listdir(local_path(upload)) == ["export_entries_error.zip"]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_exports_keep_free_text_exactly(spark, sf001, fmt):
    from entryflow.plans.entry_jobs import current_table, standard_request
    from entryflow.plans.settings import match_predicate

    settings = standard_request(
        spark, sf001, output_file_type=fmt, zip_output=True, criteria={}, include=("data.description",),
        exclude=(), max_entries=None,
    )
    snapshot = current_table(spark, sf001)
    bundle = ex.publish_export(spark, snapshot, settings, jobs._upload_dir(spark, settings.upload_id), current=True)
    rows = ex.read_bundle_rows(spark, bundle)
    if fmt == "json":
        rows = rows.select("entry_id", "data.description")
    back = {r[0]: r[1] for r in rows.collect()}
    matches = snapshot.where(match_predicate(snapshot, settings))
    want = {r[0]: r[1] for r in matches.select("entry_id", "data.description").collect()}
    assert back == want
    tricky = [v for v in want.values() if v is not None and ("\n" in v or '"' in v or "\r" in v or v != v.strip())]
    assert tricky


def test_pages_are_read_from_the_selected_entries_alone(spark, sf0001):
    from entryflow.plans.entry_jobs import count_available_job, selected_table, standard_request

    stored = selected_table(spark, sf0001, standard_request(spark, sf0001))
    assert stored.count() == count_available_job(spark, sf0001).first()["num_entries_available"] > 0
    assert {r["entry_type"] for r in stored.select("entry_type").distinct().collect()} == {"ELNSample"}
