"""Staging many requests at once against plain Python, on rows that the tests build."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from entryflow.plans.settings import ExportSettings

ENTRIES = "entry_id string, main_author string, viewers array<string>, published boolean, with_embargo boolean, n int"


@pytest.fixture(scope="module")
def snapshot(spark):
    """Entries whose keys are mostly alike at the start, so that key ranges are uneven."""
    rng = random.Random(2)
    keys = [f"e{rng.choice('aaaaab')}{rng.randint(0, 10**9):09d}" for _ in range(900)]
    rows = [(k, f"u{i % 3}", None, i % 2 == 0, False, i % 7) for i, k in enumerate(sorted(set(keys)))]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, ENTRIES).repartition(5).cache()


def requests():
    scopes = [("public", {}), ("user", {}), ("visible", {"n": 3}), ("public", {"n": 100})]
    return [(i, ExportSettings(f"u{i % 3}", owner=scope, criteria=crit, page_size=9 + i)) for i, (scope, crit) in enumerate(scopes * 2)]


def matches(snapshot, settings):
    from entryflow.plans.settings import match_predicate

    return sorted(r[0] for r in snapshot.where(match_predicate(snapshot, settings)).select("entry_id").collect())


def test_search_conditions_as_text_keep_every_value(spark):
    """Quotes, escapes and variables in a searched value, made up for the test, are only text."""
    from entryflow.operators.criteria import criteria_condition

    values = ["it's", 'a "b"', "\\n", "${spark.app.name}", "é", "", "--x"]
    rows = spark.createDataFrame([(v, [v], 2.5, True) for v in values], "name string, tags array<string>, x double, ok boolean")
    for value in values:
        wanted = criteria_condition(rows.schema, {"name": value, "tags": value, "x": 2.5, "ok": True})
        assert [r["name"] for r in rows.where(F.expr(wanted)).collect()] == [value]
