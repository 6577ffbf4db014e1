"""Personal data in texts: rules find what is certain, labelers that vote find the rest.

Four patterns with checks (e-mail and IP addresses, card and phone numbers)
always count. Looser patterns propose further spans: phone numbers without a
country code and names of people. Labelers vote on every span by its own
form, by word lists and by the text around it. Nobody has labelled the spans,
so expectation-maximisation estimates from the votes alone how reliable each
labeler is and how likely each span is personal. These likelihoods train a
classifier on the shape and the surroundings of the spans, which has the last
word on proposals.

All steps on texts and spans are DataFrame functions. The driver only sees how
often each combination of votes occurs and one weight per feature slot.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entryflow.llm.common import stored
from entryflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "name")
#: Kinds that have a pattern of their own, by which they always count.
RULED = KINDS[:4]


@dataclass(frozen=True)
class Finder:
    """A pattern for spans of one kind. ``hint`` is in every text that has one."""

    kind: str
    pattern: str
    ruled: bool
    hint: str = ""


# Titles that come before a name and are no part of it.
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora"

# A match begins where a run of its letters begins, or where the match before it ended (\G).
# Repeats give nothing back (++), so that very long runs take neither long nor much stack.
FINDERS = (
    Finder("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True, "@"),
    Finder("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", True, "."),
    Finder("card", r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,}+", True),
    Finder("phone", r"\+[0-9][ ().0-9-]+[0-9]", True, "+"),
    Finder("phone", r"[(0](?<![0-9A-Za-z.+-].)(?<![0-9][ -].)(?<!\+[ ().0-9-]{1,24}.)(?:(?<=\()0?[1-9][0-9]{1,3}\) ?)?[0-9](?:[ /-]?[0-9]){5,11}+(?![0-9A-Za-z]|[ .-][0-9])", False),
    Finder("name", rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}].)(?<!(?=(?:{TITLES})\b).)\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}+", False),
)

#: Letters of the text before and after a span that labelers and features see.
BEFORE, AFTER = 24, 4

# Words before a span that speak for its kind, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "address", "from"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "telephone", "telefon", "call", "mobile", "fax", "teléfono", "téléphone"),
    "name": ("mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "monsieur", "madame", "señor", "señora", "name"),
}
# Words before a span that speak against personal data.
COUNTER_CUES = ("version", "release", "section", "chapter", "figure", "table", "isbn", "issn", "doi", "order", "university", "street", "the")
# Common given names.
GIVEN_NAMES = (
    "Ana", "Andrea", "Anna", "Antonio", "Carlos", "Carmen", "Claire", "Daniel", "David", "Elena", "Elizabeth", "Emma", "François", "Hans",
    "Ines", "James", "Jean", "Jennifer", "John", "José", "Juan", "Julia", "Karl", "Klaus", "Laura", "Linda", "Louis", "Luis", "Marie",
    "Martin", "Mary", "Michael", "Michel", "Paul", "Peter", "Pierre", "Robert", "Sabine", "Sarah", "Sophie", "Thomas", "Ursula", "William",
)
# First digits of cards in use, and of addresses that belong to no single person's machine.
CARD_STARTS, SHARED_ADDRESSES = "^(?:4|5[1-5]|2[2-7]|3[47]|6)", r"^(?:0|127|255|22[4-9]|23[0-9])\."

VOTES = (-1, 0, 1)
LABELERS = 4
#: What labelers are taken to do at first, as counts: agree, abstain or disagree.
TRUST = {1: 2.0, 0: 2.0, -1: 0.2}
ROUNDS = 50
SLOTS = 4_096
#: Proposals from this probability on count as personal data.
THRESHOLD = 0.5


def checked(kind: Column, span: Column) -> Column:
    """Whether a match of a rule passes the check of its kind."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), lambda d, i: d.cast("int") * (1 + i % 2))
    luhn = F.aggregate(each, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0
    return (
        F.when(kind == "ip", ~span.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)"))
        .when(kind == "card", F.when(F.length(digits) <= 19, luhn).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def find_spans(docs: DataFrame) -> DataFrame:
    """All matches of all finders: one row each, and one without a span for texts that have none.

    Splitting a text by a pattern gives the stretches between its matches; their
    lengths add up to where each match is. Only matches and the letters next to them are shuffled.
    """
    text = F.coalesce("text", F.lit(""))

    def pieces(number: int, finder: Finder) -> Column:
        parts = F.arrays_zip(
            F.split(text, finder.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(finder.pattern), F.lit(0)).alias("span")
        )
        short = F.transform(parts, lambda p, i: F.struct(
            F.lit(number).alias("finder"), i.alias("place"), F.length(p["gap"]).alias("gap"), p["span"].alias("span"),
            F.right(p["gap"], F.lit(BEFORE)).alias("before"), F.left(p["gap"], F.lit(AFTER)).alias("head"),
        ))
        return F.when(text.contains(finder.hint) & text.rlike(finder.pattern), short).otherwise(F.array())

    found = F.concat(*[pieces(i, finder) for i, finder in enumerate(FINDERS)])
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = numbered.select("row", "doc_id", F.explode_outer(found).alias("p")).select("row", "doc_id", "p.*")
    order = Window.partitionBy("row", "finder").orderBy("place")
    end = F.sum(F.col("gap") + F.coalesce(F.length("span"), F.lit(0))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("end", end).withColumn("after", F.lead("head").over(order)).where("span is not null or finder is null")
    kind = F.get(F.array(*[F.lit(f.kind) for f in FINDERS]), "finder")
    ruled = F.get(F.array(*[F.lit(f.ruled) for f in FINDERS]), "finder")
    return placed.select(
        "row", "doc_id", kind.alias("kind"), ruled.alias("ruled"), (F.col("end") - F.length("span")).alias("start"), "end", "span", "before", "after"
    )


def word_before() -> Column:
    return F.regexp_extract(F.lower("before"), r"(\p{L}+)[^\p{L}\n]*$", 1)


def votes() -> Column:
    """What each labeler says of a span: 1 for personal data, -1 against it, 0 if it can't tell."""
    kind, span, word = F.col("kind"), F.col("span"), word_before()

    def vote(good: Column, bad: Column) -> Column:
        return F.when(good, 1).when(bad, -1).otherwise(0)

    cue = F.lit(False)
    for name, words in CUES.items():
        cue |= (kind == name) & word.isin(*words)
    form = F.when(kind == "email", vote(span.rlike(r"\.[A-Za-z]{2,}$"), span.rlike(r"\.[0-9-]+$"))).when(
        kind == "phone", vote(span.rlike(r"^(?:\+|\(|0).*[ ()/-]"), span.rlike("(?:0{5}|12345)"))).otherwise(0)
    known = F.when(kind == "card", vote(span.rlike(CARD_STARTS), ~span.rlike(CARD_STARTS))).when(
        kind == "ip", vote(~span.rlike(SHARED_ADDRESSES), span.rlike(SHARED_ADDRESSES))).when(
        kind == "name", vote(F.substring_index(span, " ", 1).isin(*GIVEN_NAMES), F.lit(False))).otherwise(0)
    around = vote(F.lit(False), F.coalesce(F.col("after").rlike(r"^(?:[%=_/\\]|\p{L})"), F.lit(False)) | F.col("before").rlike(r"[=_/\\#]$"))
    return F.array(form, known, vote(cue, word.isin(*COUNTER_CUES)), around)


def feature_slots() -> Column:
    """Slots for the shape of a span, the word before it and the letter after it."""
    shape = F.col("span")
    for letters, mark in ((r"\p{Lu}", "A"), (r"\p{Ll}+", "a"), ("[0-9]", "9")):
        shape = F.regexp_replace(shape, letters, mark)
    features = (F.concat("kind", F.lit(" shape "), shape), F.concat(F.lit("before "), word_before()),
                F.concat("kind", F.lit(" after "), F.regexp_replace(F.left("after", F.lit(1)), r"\p{L}", "a")))
    return F.array(*[F.pmod(F.xxhash64(f), F.lit(SLOTS)).cast("int") for f in features])


def vote_code() -> Column:
    """One number for a span's kind and votes."""
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1
    return F.aggregate("votes", kind, lambda code, v: code * 3 + v + 1).cast("int")


def estimate_likelihoods(counts: dict[int, int]) -> list[float]:
    """How likely spans with each vote code are personal data, by expectation-maximisation.

    ``counts`` tells how many spans have each code. Every kind has its own
    share of personal data, every labeler its own chance of each vote on
    personal and on other spans. Both start from a moderate trust in the labelers.
    """
    size = 3**LABELERS
    cast = {code: [VOTES[code // 3**i % 3] for i in reversed(range(LABELERS))] for code in range(size)}
    share = [0.5] * len(KINDS)
    chance = [[{v: TRUST[v * side] / sum(TRUST.values()) for v in VOTES} for side in (-1, 1)] for _ in range(LABELERS)]

    def likelihood(code: int) -> float:
        kind, own = divmod(code, size)
        no, yes = ([part] + [chance[i][side][v] for i, v in enumerate(cast[own])] for side, part in enumerate((1 - share[kind], share[kind])))
        return math.prod(yes) / (math.prod(yes) + math.prod(no))

    for _ in range(ROUNDS):
        personal = {code: likelihood(code) for code in counts}
        for kind in range(len(KINDS)):
            own = {c: n for c, n in counts.items() if c // size == kind}
            share[kind] = (1 + sum(n * personal[c] for c, n in own.items())) / (2 + sum(own.values()))
        for i in range(LABELERS):
            for side in (0, 1):
                heard = {v: TRUST[v if side else -v] for v in VOTES}
                for code, n in counts.items():
                    heard[cast[code % size][i]] += n * (personal[code] if side else 1 - personal[code])
                chance[i][side] = {v: n / sum(heard.values()) for v, n in heard.items()}
    return [likelihood(code) for code in range(len(KINDS) * size)]


def numbers(values: list[float]) -> Column:
    """A constant array; as one text it reaches Spark at once."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def train_classifier(spans: DataFrame, likelihoods: list[float]) -> Column:
    """A column with the probability that a span is personal data, learnt from likelihoods instead of labels.

    Each feature slot weighs as much as its share among personal spans differs from that among others.
    """
    likely = F.get(numbers(likelihoods), vote_code())
    seen = spans.where("span is not null").select(likely.alias("p"), F.explode(F.concat("slots", F.array(F.lit(SLOTS)))).alias("slot"))
    sums = {r["slot"]: (r["yes"], r["n"] - r["yes"]) for r in seen.groupBy("slot").agg(F.sum("p").alias("yes"), F.count("*").alias("n")).collect()}
    all_yes, all_no = (1 + v for v in sums.pop(SLOTS, (0.0, 0.0)))
    weights = [0.0] * SLOTS
    for slot, (yes, no) in sums.items():
        weights[slot] = math.log((yes + all_yes / (all_yes + all_no)) / all_yes) - math.log((no + all_no / (all_yes + all_no)) / all_no)
    weight = F.transform("slots", lambda slot: F.get(numbers(weights), slot))
    odds = F.aggregate(weight, F.lit(math.log(all_yes / all_no)), lambda total, own: total + own)
    # The votes on the span itself count beside what its features say.
    return 1 / (1 + F.exp(-(odds + F.log(likely / (1 - likely))) / 2))


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The personal data of every text: (doc_id, spans), one row per row of ``docs``.

    ``spans`` is a list of (place, start, end, kind, ruled, span), in order:
    ``place`` is that of the kind in ``KINDS``, positions count code points and
    the end is exclusive. ``ruled`` spans matched a rule; the others are
    proposals that the classifier accepts. Null and empty texts have none.
    """
    spans = find_spans(docs.select("doc_id", "text"))
    # A match that fails its check leaves a row without a span, so that its text stays in the result.
    spans = spans.withColumn("span", F.when(~F.col("ruled") | checked(F.col("kind"), F.col("span")), F.col("span")))
    spans = stored(spans.withColumn("votes", votes()).withColumn("slots", feature_slots()), "personal-spans")
    codes = spans.where("span is not null").groupBy(vote_code().alias("code")).count().collect()
    personal = train_classifier(spans, estimate_likelihoods({r["code"]: r["count"] for r in codes}))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    kept = F.when(F.col("span").isNotNull() & (F.col("ruled") | (personal >= threshold)), F.struct(place.alias("place"), "start", "end", "kind", "ruled", "span"))
    return spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(kept)).alias("spans")).drop("row")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and a list of the personal data in all of ``documents``.

    doc_id; n_email, n_ip, n_card and n_phone, the matches of the rules;
    base_sha256, a digest of these as ``kind:start:end``, joined by commas;
    spans, the same list as text, accepted proposals included.
    """
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    ruled = F.filter("spans", lambda s: s["ruled"])
    return found.select("doc_id", *map(count, RULED), F.sha2(listed(ruled), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
