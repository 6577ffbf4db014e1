"""Each text operator against brute force, a round trip or held-out rows.

All texts here are made up for the tests; abusive words stand in for toxic text.
"""

from __future__ import annotations

import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from entryflow.llm import (
    bpe, decontamination, language, licenses, line_dedup, near_duplicates, quality, repeated_passages, toxicity, vector_search,
)
from entryflow.llm.common import connected_components, prepare

SYLLABLES = ["ba", "den", "ko", "lis", "mer", "no", "pra", "qui", "ru", "sta", "tel", "vo"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


ODD = [None, "", " \n\t ", "x", "a b", "é" * 3000, prose(1, 200), prose(1, 200), "\x00|!!\n\n"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, short, long and repeated texts, with extra columns that operators also use inside."""
    prepare(spark)
    return spark.createDataFrame([(i, t, "l", i) for i, t in enumerate(ODD)], "doc_id long, text string, label string, fingerprint int")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_connected_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (40, 40), (31, 30)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == dict.fromkeys(range(21), 0) | {30: 30, 31: 30}


def test_toxicity_separates_held_out_texts(spark, odd, empty):
    texts = [prose(i, 60) + (" you pathetic scum" if i % 4 == 0 else "") for i in range(240)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    prepare(spark)
    model = toxicity.fit_toxicity(docs, labels)
    scores = dict(toxicity.score_toxicity(docs, model, "score").where("doc_id >= 160").select("doc_id", "score").collect())
    assert min(s for i, s in scores.items() if i % 4 == 0) > max(s for i, s in scores.items() if i % 4)
    capitals = docs.where("doc_id >= 160").withColumn("text", F.upper("text"))
    assert dict(toxicity.score_toxicity(capitals, model, "score").select("doc_id", "score").collect()) == scores
    assert toxicity.score_toxicity(odd, model).where("toxicity between 0 and 1").count() == len(ODD)
    assert toxicity.reject_toxic(empty, labels).count() == 0
    assert toxicity.reject_toxic(odd, labels).columns == odd.columns  # one of them is named label


@pytest.mark.parametrize("labelled", [[], [(i, 1) for i in range(40)]])
def test_no_document_is_toxic_without_labels_of_both_classes(spark, labelled):
    docs = docs_of(spark, [prose(i, 60) for i in range(40)])
    labels = spark.createDataFrame(labelled, "doc_id long, toxic int")
    assert toxicity.reject_toxic(docs, labels).count() == 40


def test_quality_learns_without_negative_labels(spark, odd, empty):
    texts = [prose(i, 50).capitalize() + "." if i % 5 else prose(i, 50).upper().replace(" ", "!! ") for i in range(400)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    prepare(spark)
    model = quality.fit_quality(docs, labels)
    assert 0.6 < model.prior < 0.95
    scores = dict(docs.where("doc_id >= 200").select("doc_id", quality.quality_score(model)).collect())
    assert min(s for i, s in scores.items() if i % 5) > max(s for i, s in scores.items() if i % 5 == 0)
    assert odd.select(quality.quality_score(model).alias("s")).where("s between 0 and 1").count() == len(ODD)
    assert quality.fit_quality(empty, labels).prior == 0.5


def test_language_of_held_out_texts(spark, odd, empty):
    other = str.maketrans("abdeiklmnopqrstuv", "zydiakrnmuwxgschf")
    rows = [(i, prose(i, 40) if i % 2 else prose(i, 40).translate(other), "aa" if i % 2 else "bb") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prepare(spark)
    trees = language.fit_languages(docs.where("doc_id < 40"))
    found = docs.where("doc_id >= 40").select("lang", language.predict_language(trees).alias("p"))
    assert found.where("lang = p.lang and p.score > 0.9").count() == 20
    assert [r[0] for r in odd.select(language.predict_language(trees)["lang"]).collect()][:3] == ["und"] * 3
    nothing = language.fit_languages(empty)
    assert {r[0] for r in odd.select(language.predict_language(nothing)["lang"]).collect()} == {"und"}


def test_code_lengths_are_those_of_probabilities(spark):
    prepare(spark)
    rows = [(0, "abracadabra", "aa")]
    trees = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for context in trees.grams[3][:5].tolist():
        whole = np.array([(context << 8 | byte) & 0xFFFFFFFF for byte in range(256)], np.uint32)
        # Escapes exclude nothing, so the probabilities of all bytes add up to at most 1.
        assert 0.5 < np.exp2(-trees.bits(whole)[:, 0].astype(float)).sum() <= 1.0001


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    base = prose(5, 400).split()
    texts = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 400, 10)] + [prose(i, 80) for i in range(40)] + ODD
    found = near_duplicates.group_near_duplicates(docs_of(spark, texts)).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in found}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert len(set(group.values())) < len(texts) - 20
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and {r["doc_id"] for r in kept.collect()} == {0, 3, 4, 5, 6, 8}
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_large_shards_lose_no_link(spark):
    nodes = spark.createDataFrame([(i, i) for i in range(64)], "id long, fingerprint long")
    links = near_duplicates.fingerprint_links(nodes, 2, shard_rows=5)
    assert {c for _, c in connected_components(links).collect()} == {0}


def test_lines_repeat_once(spark, odd, empty):
    line = prose(9, 60)
    near = line.replace(line.split()[30], line.split()[30] + "s", 1)
    docs = docs_of(spark, [line + "\nown words stay here", "Ok.\n" + line.upper() + "!", None, "Ok.\nthis text ends in another way"])
    kept = dict(line_dedup.drop_repeated_lines(docs).collect())
    assert kept == {0: line + "\nown words stay here", 1: "Ok.", 2: None, 3: "this text ends in another way"}
    assert line_dedup.edit_similarity(line, near, 0.8) == 1 - 1 / len(near)
    assert line_dedup.drop_repeated_lines(odd).count() == len(ODD)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_lines_with_one_changed_word_are_found(spark):
    rng, texts = random.Random(5), []
    for i in range(400):
        words = prose(i, rng.randint(5, 40)).split()
        changed = [*words]
        changed[rng.randrange(len(words))] = "other"
        texts += [" ".join(words), " ".join(changed)]
    near = [i for i in range(0, 800, 2) if line_dedup.edit_similarity(texts[i], texts[i + 1], 0.8) >= 0.8]
    kept = dict(line_dedup.drop_repeated_lines(docs_of(spark, texts)).collect())
    assert all(kept[i] == texts[i] for i in range(0, 800, 2))
    assert len(near) > 300 and sum(kept[i + 1] == "" for i in near) >= 0.99 * len(near)
    assert all(kept[i + 1] == texts[i + 1] for i in range(0, 800, 2) if i not in near)


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    long = "".join(chr(0x4E00 + 37 * i % 5000) for i in range(40))
    texts = ["Read more\n}\npage 12", "read more!\n}\npage 13", long, long, long[:20] + "\u4e01" + long[21:]]
    rows = [*enumerate(texts), (1, "another text with its number\nfirst"), (9, "first")]
    kept = sorted(tuple(r) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert kept == [(0, texts[0]), (1, "another text with its number\nfirst"), (1, "}\npage 13"), (2, long), (3, ""), (4, ""), (9, "")]


def test_edit_similarity_equals_the_full_distance_table():
    rng = random.Random(5)
    for _ in range(2000):
        a, b = ("".join(rng.choices("abé", k=rng.randint(0, 12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            corner, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
        whole = 1 - row[-1] / max(1, len(a), len(b))
        assert line_dedup.edit_similarity(a, b, 0.0) == whole
        assert line_dedup.edit_similarity(a, b, 0.5) == (whole if whole >= 0.5 else 0.0)


def test_reworded_benchmark_items_are_found(spark, odd, empty):
    items = [prose(100 + i, 30) for i in range(8)]
    changed = items[1].split()
    changed[7], changed[15] = "otherwise", "reworded"
    texts = [prose(i, 100) for i in range(20)] + [prose(50, 40) + " " + items[0].upper() + ", " + prose(51, 40), " ".join(changed)]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(99, None), (98, "")], "item_id long, text string")
    found = decontamination.find_benchmark_text(docs_of(spark, texts), benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(20, 0), (21, 1)]
    assert decontamination.drop_benchmark_text(odd, benchmark).count() == len(ODD)
    assert decontamination.find_benchmark_text(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_text(odd, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("growth", [1, 1_000_000])
def test_reworded_items_are_found_in_a_corpus_of_any_size(spark, growth):
    items = [prose(100 + i, 30) for i in range(8)]
    # Every third word is new, so two thirds of each item are left in order.
    reworded = [" ".join(f"new{j}" if j % 3 == 1 else w for j, w in enumerate(item.split())) for item in items]
    docs = docs_of(spark, reworded + [prose(i, 100) for i in range(20)])
    prepare(spark)
    benchmark = decontamination.Benchmark.read(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    weights = decontamination.inverse_frequencies(docs, benchmark)
    # With more documents of the same kind, only words outside the benchmark gain weight.
    weights[-1] += np.log(growth)
    passages = decontamination.benchmark_passages(docs, benchmark, weights)
    assert {r[0] for r in passages.select("doc_id").collect()} >= set(range(8))


def test_only_passages_with_enough_different_words_of_an_item_are_compared(spark):
    item = prose(100, 30).split()
    few = " ".join(item[:5] * 6)
    docs = docs_of(spark, [few, " ".join(f"{prose(i, 40)} {item[i]}" for i in range(30)), f"{prose(50, 300)} {' '.join(item[:24])}"])
    prepare(spark)
    benchmark = decontamination.Benchmark.read(spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    passages = decontamination.benchmark_passages(docs, benchmark, decontamination.inverse_frequencies(docs, benchmark))
    assert {r[0] for r in passages.select("doc_id").collect()} == {2}


def test_start_of_an_item_counts_unless_its_answer_is_missing(spark):
    item = prose(100, 30)
    start = " ".join(item.split()[:24])
    docs = docs_of(spark, [prose(i, 100) for i in range(20)] + [f"{prose(50, 40)} {start} {prose(51, 40)}"])
    prepare(spark)
    rows = [(0, item, None), (1, item, " ".join(item.split()[24:]))]
    benchmark = spark.createDataFrame(rows, "item_id long, text string, answer string")
    for items in (benchmark, benchmark.drop("answer").where("item_id = 0")):
        found = decontamination.find_benchmark_text(docs, items).select("doc_id", "item_id").collect()
        assert list(map(tuple, found)) == [(20, 0)]


def brute_passages(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first: dict[tuple, int] = {}
    for i, w in enumerate(words):
        for j in range(len(w) - window + 1):
            first.setdefault(tuple(w[j : j + window]), i)
    kept = {}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - window + 1) if first[tuple(w[j : j + window])] < i for k in range(j, j + window)}
        kept[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
    return kept


@pytest.mark.parametrize("bucket_strings", [0, 5, 1_000])
def test_repeated_passages_match_brute_force(spark, bucket_strings):
    shared = prose(7, 30)
    texts = ODD + [f"{prose(i, i)} {shared} {prose(i % 3, 12)} {shared}" for i in range(25)] + [shared, "x " * 40]
    found = repeated_passages.drop_repeated_passages(docs_of(spark, texts), 10, bucket_strings)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == brute_passages(texts, 10)


def test_a_common_phrase_alone_makes_no_texts_meet():
    phrase = prose(7, 8)
    texts = [" ".join(f"{prose(50 * i + j, 8)} {phrase}" for j in range(20)) for i in range(20)]
    found = [set(repeated_passages.window_minimisers(t.encode().split(), 50).tolist()) for t in texts]
    assert sum(map(len, found)) == len(set().union(*found))


def test_encoding_and_decoding_share_a_worker(spark, capsys):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    bpe.token_digests(docs_of(spark, ["a text"]), path).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_tokens_equal_those_of_the_tokenizers_library(spark, odd, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    texts = [*ODD, "  <|endoftext|> x", "!<|endoftext|>!", "I'll don't 'S", "aaaa" * 99, "²½Ⅷ१२", "日本語。 🏳️‍🌈", "a　　b\x85c", "\t\r\n y"]
    vocabulary, own = bpe.Vocabulary.read(path), tokenizers.Tokenizer.from_file(path)
    prepare(spark)
    coded = bpe.encode_texts(docs_of(spark, texts), vocabulary)
    for row in coded.withColumn("back", bpe.decode_column(vocabulary)("token_ids")).collect():
        expected = own.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == expected
        assert row["back"] == (row["text"] or "")
    assert bpe.token_digests(empty, path).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)] + [(300 + i, [0.5] * 6) for i in range(40)]
    rows += [(400, None), (401, [1.0] * 5 + [None]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, [1.0, 2.0])]
    prepare(spark)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", vector_search.integer_vector("embedding").alias("vector"))
    found = sorted(map(tuple, vector_search.nearest_vectors(frame, frame.where("vec_id % 50 = 0"), 5).collect()))
    vectors = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows[:340]}
    expected = []
    for q in range(0, 340, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == sorted(expected)


def test_license_lines(spark, odd, empty):
    texts = ["Some text\nreleased under the  MIT license", "Licensed under CC BY-NC 4.0.\nAll rights reserved.", "the license of his work", None]
    found = licenses.find_licenses(docs_of(spark, texts)).select("doc_id", "license", "line").collect()
    assert sorted(map(tuple, found)) == [(0, "MIT", 1), (1, "CC-BY-NC-4.0", 0), (1, "Proprietary", 1)]
    assert licenses.find_licenses(odd).count() == 0 and licenses.find_licenses(empty).count() == 0


def test_licenses_wrapped_over_lines_or_inside_them(spark):
    wrapped = textwrap.fill(dict(licenses.TEMPLATES[1:2])["MIT"], 60)
    texts = [f"{prose(1, 30)}\n{wrapped}\n{prose(2, 30)}", "x\nCopyright 2020 Foo. All rights reserved. " + prose(3, 9),
             "Released under the MIT License. All rights reserved.", "all rights\n\nreserved", "all rights are reserved"]
    found = licenses.find_licenses(docs_of(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [
        (0, "MIT", 1.0, 1, 1), (1, "Proprietary", 1.0, 1, 1), (2, "MIT", 1.0, 0, 1), (2, "Proprietary", 1.0, 0, 1),
        (3, "Proprietary", 1.0, 0, 1)]


def test_versions_and_variants_are_told_apart(spark):
    statements = {
        "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
        "Apache-1.1": ["Licensed under the Apache License, Version 1.1."],
        "MPL-1.1": ["subject to the terms of the Mozilla Public License, v. 1.1"],
        "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
        "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.0, June 1991."],
        None: ["Licensed under the Apache License, Version 3.0.", "Licensed under CC BY-NC 9.0.", "This work is licensed under the GNU General Public License, version 2.4."],
    }
    texts = [(name, text) for name, own in statements.items() for text in own]
    found = licenses.find_licenses(docs_of(spark, [f"{prose(1, 9)}\n{text} {prose(2, 9)}" for _, text in texts])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, (name, _) in enumerate(texts) if name]


def test_latent_space_is_fitted_on_every_text(spark):
    """Texts that no benchmark item is near count as well, and so do their last words."""
    items = ["red blue green grey", "one two three four"]
    texts = ["red one", "other words here that fill a passage blue two", "", None, "green four"] * 3
    docs = docs_of(spark, texts).where("text is not null")
    benchmark = decontamination.Benchmark.read(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    vocabulary, weights = benchmark.vocabulary, decontamination.inverse_frequencies(docs, benchmark)
    rows = [[vocabulary.get(w.encode(), -1) for w in t.split()[i : i + 4]] for t in [*texts, *items] if t for i in range(0, len(t.split()), 4)]
    vectors = np.zeros((len(rows), len(weights)))
    for vector, words in zip(vectors, rows):
        for word in words:
            vector[word] += weights[word] / np.sqrt(sum(weights[w] ** 2 for w in words))
    gram = vectors[:, :-1].T @ vectors[:, :-1]
    space = decontamination.latent_space(docs, benchmark, weights)[:-1]
    turned = space.T @ gram @ space
    assert np.allclose(turned, np.diag(np.diag(turned)), atol=1e-8)
    assert np.allclose(np.diag(turned), np.linalg.eigvalsh(gram), atol=1e-8)


def test_both_ways_to_the_gram_matrix_agree():
    rng = np.random.default_rng(3)
    numbers, passages = rng.integers(-1, 20, 500), np.repeat(np.arange(50), 10)
    weights, directions = rng.random(21), rng.random((21, 4))
    gram, total = np.zeros((20, 20)), np.zeros((21, 4))
    decontamination.add_gram(gram, numbers, passages, weights)
    decontamination.add_gram_times(total, numbers, passages, weights, directions)
    assert np.allclose((gram + gram.T) @ directions[:-1], total[:-1])
