"""Jobs whose results carry names or times: checked against counts from DuckDB."""

from __future__ import annotations

import json

from entryflow.plans import entry_jobs, entry_sql, export_jobs
from tests.oracle import spark_records


def _standard_count(duck) -> int:
    return duck.execute(f"WITH {entry_sql.STANDARD_MATCHES_CTE} SELECT count(*) FROM matches").fetchone()[0]


def test_page_boundaries_within_one_percent(spark, sf001, duck001):
    ranks = dict(
        duck001.execute(f"WITH {entry_sql.STANDARD_MATCHES_CTE} SELECT entry_id, rank FROM ranked").fetchall()
    )
    m = len(ranks)
    rows = sorted(spark_records(entry_jobs.approx_page_boundaries_job(spark, sf001, 100)))
    assert [r[0] for r in rows] == list(range(1, 100))
    last = 0
    for j, entry_id in rows:
        assert entry_id in ranks
        assert ranks[entry_id] >= last
        last = ranks[entry_id]
        assert abs(ranks[entry_id] - j * m / 100) <= 0.01 * m


def test_approx_count_is_close(spark, sf001, duck001):
    (estimate,) = spark_records(entry_jobs.approx_count_available_job(spark, sf001))[0]
    exact = _standard_count(duck001)
    assert abs(estimate - exact) <= 0.02 * exact


def test_publish_dataset_reports_what_it_wrote(spark, sf001, duck001):
    (name, exported, available, flag, data_rows), = spark_records(export_jobs.publish_dataset_job(spark, sf001))
    n = _standard_count(duck001)
    assert name.startswith("export_entries_") and not name.endswith(".zip")
    assert (exported, available, flag, data_rows) == (min(n, 100000), n, n > 100000, min(n, 100000))


def test_zip_members_hold_all_rows(spark, sf001, duck001):
    rows = spark_records(export_jobs.write_zip_bundle_job(spark, sf001, num_files=3))
    archives = {r[0] for r in rows}
    assert len(archives) == 3
    assert all(a.endswith(".zip") for a in archives)
    assert sorted(r[1] for r in rows) == ["data.parquet"] * 3 + ["metadata.json"] * 3
    assert sum(r[2] for r in rows if r[1] == "data.parquet") == min(_standard_count(duck001), 100000)
    assert all(r[2] is None for r in rows if r[1] == "metadata.json")


def test_verify_bundles_agree(spark, sf001, duck001):
    rows = spark_records(export_jobs.verify_export_bundle_job(spark, sf001))
    assert sorted(r[1] for r in rows) == ["csv", "json", "parquet"]
    n = min(_standard_count(duck001), 100000)
    assert all(r[2] and r[3] == n and r[4] == n and r[5] for r in rows)


def test_manifest_layout(spark, sf001, duck001):
    row = export_jobs.manifest_json_job(spark, sf001).first()
    assert row["note"].startswith("This metadata file")
    n = _standard_count(duck001)
    assert row["num_entries_available"] == n and row["error_info"] is None
    schema = json.loads(row["schema"])
    assert schema["type"] == "object"
    assert set(schema["properties"]) == {
        "num_entries_exported", "num_entries_available", "reached_max_entries_limit",
        "search_start_time", "search_end_time", "user_input", "error_info",
    }
    user_input = json.loads(row["user_input"])
    assert user_input["search_settings"]["required_exclude"] == ["results.method.method_name"]
    assert row["search_start_time"] <= row["search_end_time"]
