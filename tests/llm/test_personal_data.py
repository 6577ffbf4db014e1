"""Personal data against Python's regular expressions. All names, numbers and addresses are made up."""

from __future__ import annotations

import hashlib
import random
import re

from entryflow.llm import personal_data
from tests.llm.test_text_operators import ODD, docs_of, prose

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_rules(text):
    found = []
    for kind, pattern in RULES.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in match.group().split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append(f"{kind}:{match.start()}:{match.end()}")
    return found


def test_rules_equal_those_of_python(spark, tmp_path):
    rng = random.Random(4)
    parts = ["a.b@c.de", "_x@y.org", "@", ".", "-", " ", "+", "1", "25", "256", "4111111111111111", "0", "é🙂", "+1 (234) 567-8900", "10.0.0.1",
             "00012.3.4.5.6", "5500 0000 0000 0004", "x", "\n", "(", ")", "+49 30 1234567", "%", "007"]
    texts = [*ODD, "1-" * 9_000 + "1", "a" * 9_000, "9" * 9_000, "+" + "1 " * 9_000, "a@" + "b." * 9_000 + "c"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    docs_of(spark, texts).selectExpr("doc_id", "text", "'x' as kind", "1 as span").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = by_rules(text)
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest(), (text[:200], rows[i]["spans"][:200], expected[:5])
        assert [rows[i][f"n_{k}"] for k in RULES] == [sum(s.startswith(k) for s in expected) for k in RULES]
        assert set(expected) <= set(rows[i]["spans"].split(",")) | {""}


def test_very_long_runs_take_no_time(spark):
    """Patterns that look at each letter of a run again from every start would take hours here."""
    runs = ["a" * 2_000_000, "9" * 2_000_000, "1-" * 1_000_000, "A" + "b" * 2_000_000, "+" * 1_000_000, "(0" * 1_000_000]
    found = personal_data.find_personal_data(docs_of(spark, [run + "! a@b.de" for run in runs])).collect()
    assert [[s["span"] for s in r["spans"]] for r in found] == [["a@b.de"]] * len(runs)


def test_votes_find_names_and_numbers_that_no_rule_covers(spark):
    people = ["Mary Atwell", "Karl Lindner", "Ines Moreno", "John Porter"]
    texts = [f"{prose(i, 20)}. Please ask Mrs {people[i % 4]} or call 030 555 {1000 + i}. {prose(i + 1, 9)}" for i in range(40)]
    texts += [f"{prose(i, 20)} the Upper Chamber, section 0{i} 300 2000=x {prose(i, 5)}" for i in range(60)]
    found = {r["doc_id"]: [(s["kind"], s["span"]) for s in r["spans"]] for r in personal_data.find_personal_data(docs_of(spark, texts)).collect()}
    for i in range(40):
        assert ("name", people[i % 4]) in found[i] and ("phone", f"030 555 {1000 + i}") in found[i]
    assert not any(found[i] for i in range(40, 100))


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.cd"), (1, "a@b.cd"), (None, None)], "doc_id long, text string")
    assert sorted(len(r["spans"]) for r in personal_data.find_personal_data(docs).collect()) == [0, 1, 1]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
