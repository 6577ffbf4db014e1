"""Find benchmark passages, also reworded ones, in a corpus.

Documents are read as overlapping passages, weighted by TF-IDF over the words
that the benchmark uses. A randomised singular value decomposition, computed
over the whole corpus and the items, gives a latent space in which each passage
is compared with the benchmark by cosine. Candidates count
only if they share a long enough common subsequence of words with the item and,
where it has an answer, hold that too.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.llm.common import plain, prepare, stored, text_pieces
from entryflow.sources.tables import read_table

#: Benchmarks larger than this are refused: items, vocabulary and latent vectors travel to every task.
MOST_ITEM_WORDS = 5_000_000
LATENT_DIMENSIONS = 128
#: So many of an item's rarer words must be near a passage; sets how many words count as rarer, not what is found.
RARER_WORDS = 3
LEAST_COSINE = 0.4
#: Least share of an item's words, and of its answer's, that a document holds in order.
LEAST_COMMON = 0.6
LEAST_ANSWER = 0.5
SEED = 7
#: Bytes of text whose words are looked up at once.
TEXT_BYTES = 1 << 20
#: Words whose passages are found at once: each takes part in many items, so arrays grow to many times the text.
PASSAGE_WORDS = 1 << 17
#: Words that the latent space is fitted on at once: each takes a row of as many numbers as there are dimensions.
FITTED_WORDS = 1 << 15
#: Benchmark words up to which a task sums the whole Gram matrix (128 MB at most); pairs of words cost less than rows of directions.
GRAM_WORDS = 4_096


def passage_size(item: list[int]) -> int:
    """The length of the passages that an item is compared with."""
    return 1 << len(item).bit_length() - 1


@dataclass(frozen=True)
class Benchmark:
    """The items' words as numbers of a vocabulary, by item."""

    ids: list[int]
    items: list[list[int]]
    answers: list[list[int]]
    vocabulary: dict[bytes, int]

    @classmethod
    def read(cls, items: DataFrame) -> Benchmark:
        """Collect (item_id, text[, answer]); items without an answer have an empty one, which any text holds."""
        columns = ["item_id", "text", *(["answer"] if "answer" in items.columns else [])]
        size = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
        if size > MOST_ITEM_WORDS:
            raise ValueError(f"the benchmark has {size} words; split it into parts of {MOST_ITEM_WORDS}")
        vocabulary: dict[bytes, int] = {}
        ids, found, answers = [], [], []
        for row in items.select(*columns).where("item_id is not null").orderBy("item_id").collect():
            words = [vocabulary.setdefault(w, len(vocabulary)) for w in plain(row["text"]).split()]
            if words:
                ids.append(row["item_id"])
                found.append(words)
                answer = plain(row["answer"]).split() if len(columns) > 2 else []
                answers.append([vocabulary.setdefault(w, len(vocabulary)) for w in answer])
        return cls(ids, found, answers, vocabulary)

    def sizes(self) -> list[int]:
        """Passage lengths: the powers of two just within the items' lengths."""
        return sorted({passage_size(words) for words in self.items})

    def number_type(self) -> np.dtype:
        """The integers that words are stored as: small ones, if the vocabulary allows."""
        return np.dtype(np.int16 if len(self.vocabulary) < 1 << 15 else np.int32)

    def least_held(self) -> list[int]:
        """How many different words of each item a text has at least, if it holds enough of the item in order."""
        return [max(1, math.ceil(LEAST_COMMON * len(i) - 1e-9) - len(i) + len(set(i))) for i in self.items]

    def rarer_words(self, weights: np.ndarray) -> list[tuple[list[int], int]]:
        """The rarest words of each item, and how many of them any text has that holds the item.

        A text with ``least`` of an item's ``n`` different words lacks n - least
        at most, so it has k of any n - least + k of them.
        """
        found = []
        for item, least in zip(self.items, self.least_held(), strict=True):
            words, needed = sorted(set(item), key=lambda w: (-weights[w], w)), min(RARER_WORDS, least)
            found.append((words[: len(words) - least + needed], needed))
        return found


def word_numbers(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """The vocabulary number of each word of a text, -1 for others, as packed integers: (doc_id, numbers).

    Looking words up costs more than anything that is done with their numbers,
    so all steps read these. A frame that has them is returned as it is.
    """
    if "numbers" in docs.columns:
        return docs
    kind = benchmark.number_type()
    # Every word takes the space after it along, so that words lie end to end.
    vocabulary = pa.array([word + b" " for word in benchmark.vocabulary], pa.binary())

    def look_up(texts: pa.Array) -> pa.Array:
        plain_texts = [plain(text).replace(b"\n", b" ") + b" " for text in texts.to_pylist()]
        data = b"".join(plain_texts)
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
        offsets = np.append(0, ends).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        filled = np.diff(offsets) > 1
        found = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()[filled].astype(kind)
        last = np.searchsorted(ends, np.cumsum([len(text) for text in plain_texts]))
        packed = np.append(0, np.cumsum(filled)[last] * kind.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(packed), pa.py_buffer(found)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_pieces(batch.column("text"), TEXT_BYTES):
                yield pa.record_batch([batch.column("doc_id").slice(done, len(texts)), look_up(texts)], names=["doc_id", "numbers"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, numbers binary")


def _pieces(batches: Iterator[pa.RecordBatch], kind: np.dtype, limit: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``limit`` words: their rows, the words' numbers, and where each text starts (and ends)."""
    for batch in batches:
        if not len(batch):
            continue
        sizes = pc.binary_length(batch.column("numbers")).to_numpy() // kind.itemsize
        cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)).tolist()
        for begin, end in zip(cuts, [*cuts[1:], len(batch)], strict=True):
            rows = batch.slice(begin, end - begin)
            numbers = np.frombuffer(b"".join(rows.column("numbers").to_pylist()), kind)
            yield rows, numbers, np.append(0, np.cumsum(sizes[begin:end]))


def _places(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of all ranges, and where each range starts (and ends) among them."""
    starts = np.append(0, np.cumsum(ends - begins))
    return np.arange(starts[-1]) + np.repeat(begins - starts[:-1], ends - begins), starts


def _slices(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A list of words for each range."""
    places, offsets = _places(begins, ends)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words[places].astype(np.int32)))


def _different(numbers: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different benchmark words, out of ``size``, as (text, word)."""
    known = numbers >= 0
    pairs = np.unique(np.repeat(np.arange(len(starts) - 1) * size, np.diff(starts))[known] + numbers[known])
    return np.divmod(pairs, size)


def inverse_frequencies(docs: DataFrame, benchmark: Benchmark) -> np.ndarray:
    """log(documents / documents with the word) for each benchmark word, and last for any other word."""
    vocabulary, kind = benchmark.vocabulary, benchmark.number_type()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(vocabulary), np.int64), 0
        for texts, numbers, starts in _pieces(batches, kind, PASSAGE_WORDS):
            _, words = _different(numbers, starts, len(vocabulary))
            seen += np.bincount(words, minlength=len(vocabulary))
            rows += len(texts)
        word = np.append(np.flatnonzero(seen), -1)
        yield pa.record_batch([word, np.append(seen[word[:-1]], rows)], names=["word", "documents"])

    counts = word_numbers(docs, benchmark).select("numbers").mapInArrow(count, "word long, documents long").groupBy("word").agg(F.sum("documents"))
    found = {word: n for word, n in counts.collect()}
    total = math.log(found.get(-1, 0) + 2)
    return np.array([total - math.log(found.get(w, 0) + 1) for w in range(len(vocabulary))] + [total])


def benchmark_passages(docs: DataFrame, benchmark: Benchmark, weights: np.ndarray) -> DataFrame:
    """Passages that an item could be in, by the words around them: (doc_id, size, begin, words, around).

    Passages have the lengths of ``Benchmark.sizes`` and start every quarter of
    their length. ``words`` are their vocabulary numbers, ``around`` those of
    the text around them too, as far as an item of that size could reach.
    They have as many different words of an item as any text that holds it.
    """
    vocabulary, sizes, kind = benchmark.vocabulary, benchmark.sizes(), benchmark.number_type()
    rarer = benchmark.rarer_words(weights)
    needed, least, all_items = np.array([n for _, n in rarer]), np.array(benchmark.least_held()), len(rarer)
    reaches = 3 * np.array([passage_size(item) for item in benchmark.items])

    def uses(words_of_items: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        word, item = np.array(sorted((w, i) for i, words in enumerate(words_of_items) for w in set(words))).T
        # The last count is that of words outside the vocabulary.
        return item, np.bincount(word, minlength=len(vocabulary) + 1)

    item_words = np.array(sorted(i * len(vocabulary) + w for i, words in enumerate(benchmark.items) for w in set(words)))
    rarer_uses, all_uses = uses([words for words, _ in rarer]), uses(benchmark.items)

    def items_of(numbers: np.ndarray, use: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The items that use each word, as (place of the word, item)."""
        items, counts = use
        own = counts[numbers]
        places = np.repeat(np.arange(len(numbers)), own)
        return places, items[np.arange(len(places)) + np.repeat((np.cumsum(counts) - counts)[numbers] - np.cumsum(own) + own, own)]

    def possible_items(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which texts have enough rarer words, and enough words, of which items: texts x items."""
        texts, words = _different(numbers, starts, len(vocabulary))
        for use, enough in ((rarer_uses, needed), (all_uses, least)):
            places, items = items_of(words, use)
            held = np.bincount(texts[places] * all_items + items, minlength=(len(starts) - 1) * all_items)
            possible = held.reshape(-1, all_items) >= enough
            kept = possible.any(axis=1)[texts]
            texts, words = texts[kept], words[kept]
        return possible

    def item_starts(numbers: np.ndarray, starts: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of words from which on enough different words of an item follow within its reach, and these items."""
        texts, items = np.nonzero(possible)
        known = np.flatnonzero(numbers >= 0)
        begins = np.searchsorted(known, starts)
        own = np.diff(begins)[texts]
        places = known[np.arange(own.sum()) + np.repeat(begins[texts] - np.cumsum(own) + own, own)]
        pairs, items = np.repeat(np.arange(len(texts)), own), np.repeat(items, own)
        keys = items * len(vocabulary) + numbers[places]
        kept = item_words[np.minimum(np.searchsorted(item_words, keys), len(item_words) - 1)] == keys
        places, pairs, items = places[kept], pairs[kept], items[kept]
        # A word counts for each start from just after its last occurrence, or as far back as an item reaches, up to itself.
        width, reach = len(numbers) + reaches.max() + 1, reaches.max()
        words = pairs * len(vocabulary) + numbers[places]
        by_word = np.argsort(words, kind="stable")
        same = np.diff(words[by_word]) == 0
        before = np.full(len(places), -1)
        before[by_word[1:][same]] = places[by_word[:-1][same]]
        begins = np.sort(pairs * width + np.maximum(before, places - reaches[items]) + reach)
        held = np.searchsorted(begins, pairs * width + places + reach) - np.arange(len(places))
        enough = held >= least[items]
        return places[enough], items[enough]

    def stretches_with_items(numbers: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``item_starts`` of all texts, read in stretches of twice an item's reach that overlap by half.

        Few stretches have enough words of an item, while long texts have them for most.
        """
        step, lengths = reaches.max(), np.diff(starts)
        counts = np.where(lengths > 0, np.maximum(1, -(-lengths // step) - 1), 0)
        owners = np.repeat(np.arange(len(lengths)), counts)
        begins = starts[owners] + (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
        ends = np.minimum(begins + 2 * step, starts[owners + 1])
        places, edges = _places(begins, ends)
        possible = possible_items(numbers[places], edges)
        kept = possible.any(axis=1)
        places, edges = _places(begins[kept], ends[kept])
        found, items = item_starts(numbers[places], edges, possible[kept])
        return places[found], items

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, numbers, starts in _pieces(batches, kind, PASSAGE_WORDS):
            ids = texts.column("doc_id")
            from_here, items = stretches_with_items(numbers, starts)
            if not len(from_here):
                continue
            for size in sizes:
                own = from_here[reaches[items] == 3 * size]
                found = np.append(0, np.cumsum(np.bincount(own, minlength=len(numbers))))
                step = max(1, size // 4)
                counts = -(-np.maximum(1, np.diff(starts) - size + step) // step)
                owners = np.repeat(np.arange(len(ids)), counts)
                places = (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
                first, last = starts[owners], starts[owners + 1]
                begins, ends = first + places, np.minimum(first + places + size, last)
                keep = np.flatnonzero(found[np.minimum(last, ends + size)] > found[np.maximum(first, begins - size)])
                begins, ends = begins[keep], ends[keep]
                yield pa.record_batch(
                    [ids.take(pa.array(owners[keep])), pa.array(np.full(len(keep), size, np.int32)),
                     pa.array(places[keep].astype(np.int32)), _slices(numbers, begins, ends),
                     _slices(numbers, np.maximum(first[keep], begins - size), np.minimum(last[keep], ends + size))],
                    names=["doc_id", "size", "begin", "words", "around"],
                )

    return word_numbers(docs, benchmark).mapInArrow(
        read, "doc_id long, size int, begin int, words array<int>, around array<int>"
    )


def add_gram(gram: np.ndarray, numbers: np.ndarray, passages: np.ndarray, weights: np.ndarray) -> None:
    """Add the Gram matrix of passages' TF-IDF vectors, words x words.

    ``passages`` has the passage of each word, in order. A vector has length 1
    over all words of its passage; words outside the benchmark add to the
    length only. ``gram`` is without the words' own weights.
    """
    squares = np.bincount(passages, weights[numbers] ** 2)
    known = numbers >= 0
    words, passages = numbers[known].astype(np.int64), passages[known]
    share = 1 / np.where(squares > 0, squares, 1)[passages]
    flat = gram.reshape(-1)
    np.add.at(flat, words * (len(gram) + 1), share / 2)
    # Each word meets those some places after it in its passage; the other half of the matrix is its mirror.
    for apart in range(1, len(words)):
        near = np.flatnonzero(passages[apart:] == passages[:-apart])
        if not len(near):
            break
        np.add.at(flat, words[near] * len(gram) + words[near + apart], share[near])


def add_gram_times(
    total: np.ndarray, numbers: np.ndarray, passages: np.ndarray, weights: np.ndarray, directions: np.ndarray
) -> None:
    """Add what ``add_gram`` would give, times directions, without the matrix itself.

    ``directions`` are weighted by word already; ``total`` has yet to be.
    """
    squares = np.bincount(passages, weights[numbers] ** 2)
    known = numbers >= 0
    words, passages = numbers[known], passages[known]
    if not len(words):
        return
    new = np.diff(passages, prepend=-1) > 0
    begins, places = np.flatnonzero(new), np.cumsum(new) - 1
    squares = squares[passages[begins]]
    seen = np.add.reduceat(directions[words], begins) / np.where(squares > 0, squares, 1)[:, None]
    order = np.argsort(words, kind="stable")
    words = words[order]
    first = np.flatnonzero(np.diff(words, prepend=-1))
    total[words[first]] += np.add.reduceat(seen[places[order]], first)


def tiles(starts: np.ndarray, size: int) -> np.ndarray:
    """For each word the number of its passage, if passages lie end to end in every text."""
    lengths = np.diff(starts)
    counts = -(-lengths // size)
    return np.repeat(np.cumsum(counts) - counts, lengths) + (np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)) // size


def latent_space(docs: DataFrame, benchmark: Benchmark, weights: np.ndarray, rank: int = LATENT_DIMENSIONS) -> np.ndarray:
    """The main directions of all texts and items, words x dimensions, by randomised SVD.

    Texts are read in passages of the greatest size, end to end, so each word of
    the corpus counts once. One pass over them, a sum of small matrices over all
    tasks, gives the Gram matrix times random directions. That holds its range,
    and also what it does within that range (Nyström's approximation).
    """
    vocabulary, size, kind = benchmark.vocabulary, benchmark.sizes()[-1], benchmark.number_type()
    rank = min(rank, len(vocabulary))
    start = np.random.default_rng(SEED).standard_normal((len(vocabulary) + 1, rank))
    directions = start * weights[:, None]

    def gram_times(blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        total = np.zeros(start.shape)
        if len(vocabulary) > GRAM_WORDS:
            for numbers, passages in blocks:
                add_gram_times(total, numbers, passages, weights, directions)
            return total
        gram = np.zeros((len(vocabulary),) * 2)
        for numbers, passages in blocks:
            add_gram(gram, numbers, passages, weights)
        total[:-1] = gram @ directions[:-1] + gram.T @ directions[:-1]
        return total

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = gram_times((numbers, tiles(starts, size)) for _, numbers, starts in _pieces(batches, kind, FITTED_WORDS))
        yield pa.record_batch([pa.array([total.tobytes()])], names=["total"])

    lengths = [len(item) for item in benchmark.items]
    own = gram_times([(np.concatenate(benchmark.items), np.repeat(np.arange(len(lengths)), lengths))])
    parts = word_numbers(docs, benchmark).select("numbers").mapInArrow(part, "total binary")
    total = weights[:, None] * (own + parts.rdd.map(lambda row: np.frombuffer(row[0]).reshape(start.shape)).treeAggregate(
        0.0, lambda a, b: a + b, lambda a, b: a + b
    ))
    basis, inside = np.linalg.qr(total)
    core = start.T @ total
    _, turned = np.linalg.eigh(inside @ np.linalg.pinv((core + core.T) / 2, hermitian=True) @ inside.T)
    return basis @ turned


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence of words.

    Bit-parallel: bit i of ``row`` is clear where the item's first i + 1 words gain a match.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        if hits := row & places.get(word, 0):
            row = (row + hits | row - hits) & full
    return len(item) - row.bit_count()


def find_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, cosine, common), one row per pair.

    ``common`` is the share of the item's words found in order. Null texts,
    texts without words and rows without an id match nothing; an empty
    benchmark has no matches.
    """
    spark = docs.sparkSession
    prepare(spark)
    schema = "doc_id long, item_id long, cosine double, common double"
    benchmark = Benchmark.read(items)
    if not benchmark.items:
        return spark.createDataFrame([], schema)
    docs = stored(word_numbers(docs.where("doc_id is not null and text is not null"), benchmark), "word-numbers")
    weights = inverse_frequencies(docs, benchmark)
    passages = stored(benchmark_passages(docs, benchmark, weights), "passages")
    space = latent_space(docs, benchmark, weights)

    # Scaling a passage does not turn it, so its words' weighted directions are summed as they are.
    turned = (space * np.append(weights[:-1], 0)[:, None]).astype(np.float32)

    def latent(passages: pa.Array) -> np.ndarray:
        sizes = passages.value_lengths().to_numpy()
        rows = np.add.reduceat(turned[passages.flatten().to_numpy()], np.cumsum(sizes) - sizes)
        norms = np.linalg.norm(rows, axis=1, keepdims=True)
        return rows / np.where(norms > 0, norms, 1)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = latent(pa.array(benchmark.items, pa.list_(pa.int32()))).T
        item_sizes = np.array([passage_size(item) for item in benchmark.items])
        different = [set(item) for item in benchmark.items]
        least_held = benchmark.least_held()
        for batch in batches:
            rows = []
            cosines = latent(batch.column("words")) @ targets if len(batch) else np.zeros((0, len(item_sizes)))
            near = (cosines >= LEAST_COSINE) & (batch.column("size").to_numpy()[:, None] == item_sizes)
            around = batch.column("around")
            ends, words = np.cumsum(around.value_lengths().to_numpy()), around.flatten().to_numpy()
            for i in np.flatnonzero(near.any(axis=1)).tolist():
                text = words[ends[i - 1] if i else 0 : ends[i]].tolist()
                held = set(text)
                for j in np.flatnonzero(near[i]).tolist():
                    # Words of the item that the text lacks can't be common, whatever the order.
                    if len(different[j] & held) < least_held[j]:
                        continue
                    item, answer = benchmark.items[j], benchmark.answers[j]
                    common = common_subsequence(item, text) / len(item)
                    if common >= LEAST_COMMON and common_subsequence(answer, text) >= LEAST_ANSWER * len(answer):
                        rows.append((batch.column("doc_id")[i].as_py(), benchmark.ids[j], float(cosines[i, j]), common))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = pa.int64(), pa.int64(), pa.float64(), pa.float64()
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "cosine", "common"]
            )

    found = passages.mapInArrow(match, schema)
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


def drop_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    return docs.join(find_benchmark_text(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of a document of ``documents`` and an item of ``benchmark`` that it holds."""
    return find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
