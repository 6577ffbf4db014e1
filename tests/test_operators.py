"""Operators on small rows built here, including odd ones, checked by brute force."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from entryflow.functions.columns import leaf_view, stringify_nested
from entryflow.operators import access, bundles, criteria, paging, projection, union
from entryflow.sinks import files as sink
from entryflow.sinks import json_array
from entryflow.sinks.fs import local_path
from entryflow.session import new_work_dir

NESTED = (
    "entry_id string, viewers array<string>, published boolean, with_embargo boolean, main_author string, "
    "results struct<method: struct<method_name: string, program: string>, score: double>, "
    "data struct<items: array<struct<lot: string, qty: bigint>>, tags: array<string>>"
)


@pytest.fixture(scope="module")
def nested(spark):
    rows = [
        ("e1", ["u1", "u2"], True, False, "u9", {"method": {"method_name": "DFT", "program": "p"}, "score": 1.0},
         {"items": [{"lot": "L1", "qty": 3}, {"lot": None, "qty": 4}], "tags": ["Si", "O"]}),
        ("e2", None, True, None, "u1", None, None),
        ("e3", ["u3", None, "u3"], False, False, None, {"method": None, "score": None}, {"items": [], "tags": None}),
        ("e4", [], None, True, "u2", {"method": {"method_name": None, "program": None}, "score": float("nan")},
         {"items": None, "tags": ["si"]}),
    ]
    return spark.createDataFrame(rows, NESTED)


def _ids(df):
    return sorted(r[0] for r in df.select("entry_id").collect())


# -- scopes ---------------------------------------------------------------------


def test_scopes_never_grant_on_null(spark, nested):
    got = {s: _ids(access.filter_owner(nested, "u1", s)) for s in access.SCOPES}
    assert got["public"] == ["e1"]  # e2 has a null embargo flag
    assert got["user"] == ["e2"]
    assert got["shared"] == ["e1", "e2"]
    assert got["visible"] == ["e1", "e2"]
    assert got["staging"] == []
    assert _ids(access.filter_owner(nested, "u3", "staging")) == ["e3"]
    with pytest.raises(ValueError):
        access.scope_predicate("everyone", "u1")


def test_scope_counts_count_repeated_viewers_once(spark, nested):
    accounts = spark.createDataFrame([("u1",), ("u3",), ("nobody",)], "user_id string")
    rows = {r["user_id"]: r.asDict() for r in access.owner_scope_counts(nested, accounts).collect()}
    assert rows["u3"]["shared"] == 1 and rows["u3"]["staging"] == 1
    assert rows["nobody"] == {"user_id": "nobody", "public": 1, "user": 0, "shared": 0, "visible": 1, "staging": 0}
    assert rows["u1"]["visible"] == 2


# -- criteria -------------------------------------------------------------------


def test_criteria_semantics(spark, nested):
    def keep(c):
        return _ids(criteria.filter_query(nested, c))

    assert keep({}) == ["e1", "e2", "e3", "e4"]
    assert keep({"data.tags": "Si"}) == ["e1"]  # case counts
    assert keep({"data.items.lot": "L1"}) == ["e1"]  # through an array of structs
    assert keep({"data.items.qty": 4}) == ["e1"]
    assert keep({"results.method.method_name": "DFT", "published": True}) == ["e1"]
    assert keep({"results.score": "1.0"}) == []  # a string never equals a number
    assert keep({"results.method.method_name": None}) == []  # null never holds
    with pytest.raises(criteria.UnknownPathError):
        keep({"results.method": "DFT"})  # a struct is not a leaf
    with pytest.raises(criteria.UnknownPathError):
        keep({"no.such": 1})


# -- projection -------------------------------------------------------------------


def test_include_keeps_subtrees_and_null_structs(spark, nested):
    out = projection.project_include(nested, ["results*"])
    assert out.columns == ["entry_id", "results"]
    rows = {r["entry_id"]: r["results"] for r in out.collect()}
    assert rows["e2"] is None


def test_exclude_wins_and_drops_empty_structs(spark, nested):
    out = projection.project_exclude(nested, ["results.method.*", "data.items"], include=["results*", "data.*"])
    assert out.columns == ["entry_id", "results", "data"]
    schema = out.schema
    assert [f.name for f in schema["results"].dataType.fields] == ["score"]
    assert [f.name for f in schema["data"].dataType.fields] == ["tags"]
    rows = {r["entry_id"]: r for r in out.collect()}
    assert rows["e2"]["results"] is None and rows["e2"]["data"] is None
    assert rows["e3"]["results"]["score"] is None


def test_projection_inside_arrays_of_structs(spark, nested):
    out = projection.project_exclude(nested, ["data.items.qty"], include=["data.items"])
    rows = {r["entry_id"]: r["data"] for r in out.collect()}
    assert [x.asDict() for x in rows["e1"]["items"]] == [{"lot": "L1"}, {"lot": None}]
    assert rows["e4"]["items"] is None
    assert projection.kept_leaf_paths(nested.schema, ["data.items"], ["data.items.qty"]) == ["entry_id", "data.items.lot"]


def test_flatten_and_collisions(spark, nested):
    flat = projection.flatten_entries(nested)
    assert "results.method.method_name" in flat.columns and "data.items" in flat.columns
    null_row = flat.where("entry_id = 'e2'").select("`results.method.program`").first()[0]
    assert null_row is None
    clash = nested.select("entry_id", "results", F.lit("x").alias("results.score"))
    with pytest.raises(ValueError):
        projection.flatten_entries(clash)


def test_leaf_view_splits_lists_of_structs(spark, nested):
    view = leaf_view(nested)
    assert "data_items_lot" in view.columns and "data_items_qty" in view.columns
    row = view.where("entry_id = 'e1'").first()
    assert row["data_items_lot"] == ["L1", None] and row["data_items_qty"] == [3, 4]


def test_stringify_keeps_nulls_and_field_names(spark, nested):
    text = stringify_nested(projection.flatten_entries(nested))
    rows = {r["entry_id"]: r for r in text.collect()}
    assert rows["e2"]["viewers"] is None
    assert rows["e4"]["viewers"] == "[]"
    assert json.loads(rows["e1"]["data.items"]) == [{"lot": "L1", "qty": 3}, {"lot": None, "qty": 4}]


# -- paging -----------------------------------------------------------------------


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_rank_matches_row_number_for_any_layout(spark, partitions):
    keys = [f"k{random.Random(7).randint(0, 10**6) + i:08d}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "entry_id string").repartition(partitions)
    ranked = paging.rank_by_key(df)
    got = sorted((r["rank"], r["entry_id"]) for r in ranked.df.collect())
    assert got == list(enumerate(sorted(keys), start=1))
    assert ranked.total == 500


@pytest.mark.parametrize(
    "matches,page_size,cap,sizes,exported,flag",
    [
        (0, 10, 100, [], 0, False),
        (25, 10, None, [10, 10, 5], 25, False),
        (20, 10, 20, [10, 10], 20, False),
        (25, 10, 20, [10, 10], 20, True),
        (25, 10, 22, [10, 10, 2], 22, True),
    ],
)
def test_page_boundaries(spark, matches, page_size, cap, sizes, exported, flag):
    df = spark.createDataFrame([(f"e{i:03d}",) for i in range(matches)], "entry_id string")
    ranked = paging.rank_by_key(df)
    stats = sorted(paging.page_stats(ranked, page_size, cap).collect())
    assert [r["num_entries_exported"] for r in stats] == sizes
    summary = paging.export_summary(ranked.total, cap)
    assert summary["num_entries_exported"] == exported and summary["reached_max_entries_limit"] == flag
    if stats:
        assert stats[-1]["next_page_after_value"] == (f"e{exported - 1:03d}" if flag else None)


def test_zero_cap_and_page_size_are_rejected(spark):
    df = spark.createDataFrame([("a",)], "entry_id string")
    with pytest.raises(ValueError):
        paging.limit_export(paging.rank_by_key(df), 0)
    with pytest.raises(ValueError):
        paging.assign_pages(paging.rank_by_key(df), 0, 10)


def test_page_after_cursor_is_exclusive(spark):
    df = spark.createDataFrame([(f"e{i}",) for i in range(10)], "entry_id string")
    got = [(r["entry_id"], r["rank"]) for r in paging.page_after(df, "e3", 3).orderBy("rank").collect()]
    assert got == [("e4", 1), ("e5", 2), ("e6", 3)]


def test_page_boundaries_split_evenly(spark):
    df = spark.createDataFrame([(f"e{i:05d}",) for i in range(2000)], "entry_id string")
    rows = sorted(paging.approx_page_boundaries(df, 10).collect())
    assert [r["boundary_no"] for r in rows] == list(range(1, 10))
    for r in rows:
        below = int(r["entry_id"][1:]) + 1
        assert abs(below - r["boundary_no"] * 200) <= 20


# -- bundle names -------------------------------------------------------------------


def _brute_force_names(claims, existing):
    taken = {(u, k): set(v) for (u, k), v in existing.items()}
    out = {}
    for rid, upload, base, zipped, when in sorted(claims, key=lambda c: (c[4], c[0])):
        kind = "zip" if zipped else "dir"
        names = taken.setdefault((upload, kind), set())
        n = 0
        while True:
            name = base + ("" if n == 0 else f"({n})") + (".zip" if zipped else "")
            if name not in names:
                break
            n += 1
        names.add(name)
        out[rid] = name
    return out


def test_claimed_names_match_brute_force(spark):
    rng = random.Random(3)
    from datetime import datetime, timedelta

    t0 = datetime(2024, 1, 1)
    claims, files = [], []
    for rid in range(60):
        upload = rng.choice(["U1", "U2"])
        base = rng.choice(["export_entries_a", "export_entries_b", "export_entries_error"])
        claims.append((rid, upload, base, rng.random() < 0.5, t0 + timedelta(seconds=rng.randint(0, 5))))
    for _ in range(40):
        upload = rng.choice(["U1", "U2"])
        base = rng.choice(["export_entries_a", "export_entries_b", "export_entries_error"])
        k = rng.choice(["", "(1)", "(2)", "(4)", "(03)"])
        files.append((upload, rng.choice([f"{base}{k}.zip", f"{base}{k}/data.parquet", f"{base}{k}", f"raw/{base}{k}.zip"])))
    existing = {}
    for upload, path in set(files):
        if "/" not in path and path.endswith(".zip"):
            existing.setdefault((upload, "zip"), set()).add(path)
        existing.setdefault((upload, "dir"), set()).add(path.split("/")[0])
    want = _brute_force_names(claims, existing)
    claim_df = spark.createDataFrame(claims, "request_id bigint, upload_id string, base string, zipped boolean, submitted_at timestamp")
    file_df = spark.createDataFrame(files, "upload_id string, path string")
    got = {r["request_id"]: r["bundle_name"] for r in bundles.claim_names(claim_df, file_df).collect()}
    assert got == want


def test_bundle_base_formats_time(spark):
    df = spark.createDataFrame(
        [("2024-12-19 11:31:28.558410",), ("2020-03-01 22:04:06",)], "t string"
    ).select(bundles.bundle_base(F.col("t").cast("timestamp")).alias("b"))
    assert [r["b"] for r in df.collect()] == [
        "export_entries_2024-12-19T11-31-28.558410+00-00",
        "export_entries_2020-03-01T22-04-06+00-00",
    ]


# -- union ------------------------------------------------------------------------


def test_union_widens_by_name(spark):
    a = spark.createDataFrame([(1, 3, {"a": "x"})], "id bigint, v bigint, meta struct<a: string>")
    b = spark.createDataFrame([(2, 2.5, {"a": "y", "b": 7}, "e")], "id bigint, v double, meta struct<a: string, b: bigint>, extra string")
    c = spark.createDataFrame([(5, 3)], "extra bigint, id bigint")
    d = spark.createDataFrame([(4, None, "3.0")], "id bigint, meta void, v string")
    out = union.union_batches([a, b, c, d])
    assert out.schema.simpleString() == "struct<id:bigint,v:string,meta:struct<a:string,b:bigint>,extra:string>"
    rows = sorted((r["id"], r["v"], r["extra"]) for r in out.collect())
    assert rows == [(1, "3", None), (2, "2.5", "e"), (3, None, "5"), (4, "3.0", None)]


# -- page payloads ------------------------------------------------------------------


# -- writers ----------------------------------------------------------------------


def test_csv_round_trip_keeps_text_exactly(spark):
    # Text values made up for the test, each one awkward for CSV.
    texts = [None, "", "  outer spaces  ", "a,b", 'say "hi"', "it's", "back\\slash", "line\nbreak", "crlf\r\nend", "naïve ☃", "\ttab"]
    df = spark.createDataFrame([(f"e{i:02d}", t, [1.0, None]) for i, t in enumerate(texts)], "entry_id string, text string, nums array<double>")
    out = new_work_dir(spark, "csv_round_trip")
    path = sink.write_dataset(df, "csv", out, num_files=3)
    back = sink.read_csv(spark, path, "entry_id string, text string, nums string")
    got = {r["entry_id"]: (r["text"], r["nums"]) for r in back.collect()}
    assert {k: v[0] for k, v in got.items()} == {f"e{i:02d}": t for i, t in enumerate(texts)}
    assert all(json.loads(v[1]) == [1.0, None] for v in got.values())
    for name in os.listdir(local_path(path)):
        if name.endswith(".csv"):
            with open(os.path.join(local_path(path), name), encoding="utf-8") as fh:
                assert fh.readline().startswith("entry_id,text,nums")


def test_sharded_json_arrays_each_parse(spark):
    df = spark.createDataFrame([(f"e{i:03d}", json.dumps({"entry_id": f"e{i:03d}"})) for i in range(50)], "k string, text string")
    out = new_work_dir(spark, "json_shards")
    files = json_array.write_sharded_arrays(df, "k", "text", out, 4)
    seen = []
    for f in files:
        with open(local_path(f), encoding="utf-8") as fh:
            seen.extend(e["entry_id"] for e in json.load(fh))
    assert seen == [f"e{i:03d}" for i in range(50)]


def test_empty_json_array(spark):
    df = spark.createDataFrame([], "k string, text string")
    out = new_work_dir(spark, "json_empty")
    path = json_array.write_single_array(df, "k", "text", out, "data.json")
    with open(local_path(path), encoding="utf-8") as fh:
        assert json.load(fh) == []


def test_latest_rows_with_a_hot_group_of_copies(spark):
    from datetime import datetime, timedelta

    from entryflow.operators.snapshot import current_entries

    # Made-up change log: one entry holds a third of all rows as exact copies,
    # older versions arrive late, and a null version never wins.
    t0 = datetime(2024, 1, 1)
    rows = [("hot", t0 + timedelta(days=2), "newest")] * 1000
    rows += [("hot", t0, "old")] * 5
    rows += [(f"e{i % 400}", t0 + timedelta(hours=i), f"v{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "entry_id string, last_processing_time timestamp, state string").repartition(7)
    want = {}
    for key, ts, state in rows:
        if key not in want or ts > want[key][0]:
            want[key] = (ts, state)
    got = {r["entry_id"]: (r["last_processing_time"], r["state"]) for r in current_entries(df).collect()}
    assert got == want


def test_scope_counts_with_a_hot_author(spark):
    # Made-up entries: one author owns a third of them; viewers repeat and hold nulls.
    rows = []
    for i in range(900):
        author = "hot" if i % 3 == 0 else f"a{i % 50}"
        viewers = [f"a{i % 7}", f"a{i % 7}", None] if i % 4 else None
        rows.append((f"e{i}", author, viewers, i % 5 != 0, i % 11 == 0 if i % 13 else None))
    df = spark.createDataFrame(rows, "entry_id string, main_author string, viewers array<string>, published boolean, with_embargo boolean")
    users = ["hot", "a0", "a3", "a6", "nobody"]
    accounts = spark.createDataFrame([(u,) for u in users], "user_id string")
    got = {r["user_id"]: r.asDict() for r in access.owner_scope_counts(df, accounts).collect()}

    def public(r):
        return bool(r[3]) and r[4] is False

    for u in users:
        own = [r for r in rows if r[1] == u]
        shared = [r for r in rows if r[1] == u or (r[2] is not None and u in r[2])]
        want = {
            "user_id": u,
            "public": sum(public(r) for r in rows),
            "user": len(own),
            "shared": len(shared),
            "visible": sum(public(r) or r in shared for r in rows),
            "staging": sum(r[3] is False for r in shared),
        }
        assert got[u] == want


def test_capped_ranking_orders_only_the_first_keys(spark):
    df = spark.range(4000).select(F.format_string("e%05d", "id").alias("entry_id"))
    near = paging.first_by_key(df, 100)
    assert 100 <= near.count() <= 400
    first = sorted(r["entry_id"] for r in paging.rank_by_key(near).capped(100).collect())
    assert first == [f"e{i:05d}" for i in range(100)]
    assert paging.first_by_key(df, 5000).count() == 4000


def test_only_selected_entries_bring_their_columns(spark):
    rows = [("a", 1, "old"), ("a", 2, "new"), ("b", 1, "new"), ("b", 2, "old"), ("c", 1, None)]
    index = spark.createDataFrame(rows, "entry_id string, version int, text string")
    found = paging.latest_matching(index, F.col("text") == "new", [F.col("text")], version="version")
    assert [tuple(r) for r in found.collect()] == [("a", "new")]


def test_latest_rows_of_single_keys_are_not_shuffled(spark):
    from entryflow.operators.snapshot import latest_rows, latest_rows_in_place

    rows = [(f"k{i}", i % 5, "x" * 20) for i in range(3000)] + [(f"k{i}", 7, "y") for i in range(0, 3000, 9)] + [(None, 1, "a"), (None, 2, "b")]
    df = spark.createDataFrame(rows + rows[:40], "entry_id string, v int, text string").repartition(6)
    found = latest_rows_in_place(df, "entry_id", "v")
    assert sorted(map(str, found.collect())) == sorted(map(str, latest_rows(df, "entry_id", "v").collect()))
    once = df.where("v < 7 and entry_id is not null").distinct().repartition(5).withColumn("home", F.spark_partition_id()).localCheckpoint()
    tasks = latest_rows_in_place(once, "entry_id", "v").select("home", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 3000 and all(r["home"] == r["task"] for r in tasks)


def test_capped_exports_reduce_only_the_entries_up_to_the_cap(spark, monkeypatch):
    from entryflow.plans import export
    from entryflow.plans.settings import ExportSettings

    schema = "entry_id string, last_processing_time timestamp, main_author string, viewers array<string>, published boolean, with_embargo boolean, n int"
    times = [datetime(2024, 1, d, tzinfo=timezone.utc) for d in (1, 2)]
    rows = [(f"e{i:05d}", t, "u", None, i % 10 > 0 or t == times[0], False, k) for i in range(4000) for k, t in enumerate(times)]
    index, read = spark.createDataFrame(rows, schema).repartition(4), []
    monkeypatch.setattr(export, "export_matches", lambda df, settings, own=export.export_matches: read.append(df.count()) or own(df, settings))
    found, total = export.export_rows(index, ExportSettings("u", owner="public", max_entries=50))
    assert total == 3600 and read[0] < 400
    expected = [(f"e{i:05d}", 1) for i in range(100) if i % 10][:50]
    assert [tuple(r) for r in found.orderBy("rank").select("entry_id", "n").collect()] == expected
