"""Find licence statements in documents, with DataFrame functions only.

Runs of words of a text, across line breaks, are compared with the wording of
known licences by the Dice coefficient of their word bigrams. The best run
starts and ends with bigrams of the wording, so only those are tried, and only
in texts that hold one of the words without which no wording is reached.

Licences of one family differ in a word or number only, so these must agree:
a statement of another version or variant is never taken for the nearest wording.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.sources.tables import read_table

#: Usual wordings of licence statements, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-1.1", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("Proprietary", "All rights reserved."),
]
LEAST_DICE = 0.8
#: Words that tell licences of one family apart, beside numbers.
VARIANTS = ("nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike", "affero", "lesser", "library")


def normal_words(text: str | Column) -> Column:
    """Lower-cased words of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, by the place of the first; the last word stands alone."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def marks(words: Column) -> Column:
    """The numbers and variants that a run of words names."""
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w.isin(*VARIANTS) | w.rlike("^[0-9]{1,2}$"))))


def same_licence(run: Column, words: Column, wording: list[str]) -> Column:
    """Whether a run names the numbers and variants of a wording, and its version doesn't go on after it."""
    after = F.get(words, run["end"] + 2)
    goes_on = F.coalesce(F.get(words, run["end"] + 1).rlike("^[0-9]$") & after.rlike("^[1-9]$"), F.lit(False))
    named = marks(F.slice(words, run["begin"] + 1, run["end"] - run["begin"] + 2))
    return (named == F.array(*map(F.lit, wording)).cast("array<string>")) & ~goes_on


def telling_words(grams: set[str], needed: int) -> set[str]:
    """Long words of a wording, so many that fewer than ``needed`` of its bigrams do without them."""
    found: set[str] = set()
    for word in sorted({w for g in grams for w in g.split()}, key=lambda w: (-len(w), w)):
        if sum(found.isdisjoint(g.split()) for g in grams) < needed:
            break
        found.add(word)
    return found


def statements(own: Column, grams: set[str], needed: int, least: float) -> Column:
    """Runs of words that reach ``least`` with one wording: (dice, begin, end), the best one from each start.

    ``own`` are the places (at) of the wording's bigrams (gram) in a text. A run's
    bigrams count once if they are the wording's, and each time if not.
    """
    # 2 common / (a + b) >= least needs sizes within this factor of each other, as common <= min(a, b).
    reach = int(len(grams) * (2 - least) / least + 1e-9)
    tails = F.filter(
        F.transform(own, lambda _, i: F.slice(own, i + 1, F.lit(reach))),
        lambda tail: F.get(tail, F.lit(needed - 1))["at"] - tail[0]["at"] < reach,
    )

    def longer(best: Column, hit: Column, begin: Column) -> Column:
        seen, hits = F.array_union(best["seen"], F.array(hit["gram"])), best["hits"] + 1
        dice = 2 * F.size(seen) / (len(grams) + F.size(seen) + hit["at"] - begin + 1 - hits)
        better = dice > best["dice"]
        return F.struct(
            seen.alias("seen"), hits.alias("hits"), F.when(better, dice).otherwise(best["dice"]).alias("dice"),
            F.when(better, hit["at"]).otherwise(best["end"]).alias("end"),
        )

    def best_run(tail: Column) -> Column:
        begin = tail[0]["at"]
        start = F.struct(
            F.array().cast("array<string>").alias("seen"), F.lit(0).alias("hits"), F.lit(0.0).alias("dice"), begin.alias("end")
        )
        return F.aggregate(
            tail, start, lambda best, hit: longer(best, hit, begin),
            lambda best: F.struct(best["dice"].alias("dice"), begin.alias("begin"), best["end"].alias("end")),
        )

    return F.filter(F.transform(tails, best_run), lambda run: run["dice"] >= least)


def best_apart(runs: Column) -> Column:
    """The best runs that share no word; ``runs`` are sorted from the best one."""
    return F.aggregate(runs, F.slice(runs, 1, 0), lambda kept, run: F.when(
        F.exists(kept, lambda k: (k["begin"] <= run["end"] + 1) & (run["begin"] <= k["end"] + 1)), kept
    ).otherwise(F.array_append(kept, run)))


def line_of(word: Column, line_words: Column) -> Column:
    """The number of the line that holds a text's word, by the number of words on each line."""
    return F.aggregate(
        line_words, F.struct(F.lit(0).alias("words"), F.lit(-1).alias("line")),
        lambda a, n: F.when(a["words"] > word, a).otherwise(F.struct((a["words"] + n).alias("words"), (a["line"] + 1).alias("line"))),
        lambda a: a["line"],
    )


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """Licence statements by document: (doc_id, license, dice, line, lines).

    A statement may be part of a line or wrapped over several. One row per
    document and licence, with the best Dice coefficient, the number of the
    first line on which a statement starts (from 0) and the number of such
    lines. Words count for their best wording only, the first one of equals.
    Null and empty texts have none; rows that share a doc_id are one document.
    """
    wordings = docs.sparkSession.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(TEMPLATES if templates is None else templates)],
        "place int, license string, wording string",
    )
    known = []
    own_words = normal_words("wording")
    for row in wordings.select("place", "license", bigrams(own_words).alias("grams"), marks(own_words).alias("marks")).collect():
        if grams := set(row["grams"][:-1]):
            needed = math.ceil(len(grams) * least / (2 - least) - 1e-9)
            known.append((row["place"], row["license"], grams, needed, row["marks"]))
    if not known:
        return docs.sparkSession.createDataFrame([], "doc_id long, license string, dice double, line int, lines long")
    telling = {word for _, _, grams, needed, _ in known for word in telling_words(grams, needed)}
    every = {gram for _, _, grams, *_ in known for gram in grams}

    words = docs.select("doc_id", "text", normal_words("text").alias("words"))
    hits = words.where(F.arrays_overlap("words", F.array(*map(F.lit, sorted(telling))))).select(
        "doc_id", "words",
        F.transform(F.split("text", "\n"), lambda line: F.size(normal_words(line))).alias("line_words"),
        F.filter(
            F.transform(bigrams(F.col("words")), lambda gram, at: F.struct(at.alias("at"), gram.alias("gram"))),
            lambda hit: hit["gram"].isin(*every),
        ).alias("hits"),
    )

    def named(runs: Column, place: int, name: str) -> Column:
        return F.transform(runs, lambda run: F.struct(
            run["dice"].alias("dice"), F.lit(-place).alias("order"), run["begin"].alias("begin"), run["end"].alias("end"),
            F.lit(name).alias("license"),
        ))

    def of_wording(grams: set[str], place: int) -> Column:
        return F.filter("hits", lambda hit: hit["gram"].isin(*grams)).alias(f"own{place}")

    # As columns, the bigrams of each wording are looked up once and not again for each run.
    owned = hits.select("doc_id", "words", "line_words", *(of_wording(grams, place) for place, _, grams, *_ in known))

    def runs_of(place: int, name: str, grams: set[str], needed: int, own_marks: list[str]) -> Column:
        reached = statements(F.col(f"own{place}"), grams, needed, least)
        return named(F.filter(reached, lambda run: same_licence(run, F.col("words"), own_marks)), place, name)

    runs = F.concat(*(runs_of(*wording) for wording in known))
    found = (
        owned.select("doc_id", "line_words", F.sort_array(runs, asc=False).alias("runs"))
        .select("doc_id", "line_words", F.explode(best_apart(F.col("runs"))).alias("run"))
        .select("doc_id", "run.license", "run.dice", line_of(F.col("run.begin"), F.col("line_words")).alias("line"))
    )
    return found.groupBy("doc_id", "license").agg(
        F.max("dice").alias("dice"), F.min("line").alias("line"), F.size(F.collect_set("line")).cast("long").alias("lines")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all of ``documents``."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
