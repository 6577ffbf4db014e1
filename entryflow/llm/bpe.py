"""Byte-pair encoding and decoding by speculating and verifying.

Each different word of a batch is first cut by greedy longest match, which is
cheap but not always what merging gives. A cut is right exactly if every two
neighbouring tokens are compatible: no merge across their border comes before
the merges that built them. That test runs over all neighbours of all words at
once; only the words that fail it are merged step by step.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.llm.common import prepare
from entryflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Different words whose tokens a task remembers before it starts anew.
REMEMBERED_WORDS = 100_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others follow from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary whose ids follow the order of its merges."""

    tokens: list[bytes]
    merges: list[tuple[int, int]]
    special: dict[str, int]
    remembered: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, vocab = byte_letters(), content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for text, token in vocab.items():
            tokens[token] = bytes(letters[c] for c in text)
        for text, token in special.items():
            tokens[token] = text.encode()
        merges = []
        for place, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            if vocab[left + right] != 256 + place:
                raise ValueError("token ids must follow the order of the merges")
            merges.append((vocab[left], vocab[right]))
        return cls(tokens, merges, special)

    @cached_property
    def ids(self) -> dict[bytes, int]:
        """Tokens that a text can be cut into: those that merging their own bytes gives."""
        left, right = self.parts[256:].T
        whole = [True] * 256
        for (a, b), alone in zip(self.merges, self.compatible(left, right, np.arange(256, 256 + len(left))), strict=True):
            whole.append(bool(alone) and whole[a] and whole[b])
        return {self.tokens[i]: i for i, good in enumerate(whole) if good}

    @cached_property
    def byte_ids(self) -> np.ndarray:
        own = {t: i for i, t in enumerate(self.tokens[:256])}
        return np.array([own[bytes([b])] for b in range(256)])

    @cached_property
    def reach(self) -> dict[bytes, int]:
        """Length of the longest token that begins with the same three bytes."""
        longest: dict[bytes, int] = {}
        for token in self.ids:
            longest[token[:3]] = max(len(token), longest.get(token[:3], 0))
        return longest

    @cached_property
    def letters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each token begins in the bytes of all tokens, its length, and these bytes."""
        lengths = np.array([len(t) for t in self.tokens])
        return np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(self.tokens), np.uint8)

    @cached_property
    def parts(self) -> np.ndarray:
        """Left and right part of each token; single bytes have none."""
        return np.array([(0, 0)] * 256 + self.merges)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All mergeable pairs as sorted numbers, and the tokens that they make."""
        keys = np.array([a << 32 | b for a, b in self.merges])
        order = np.argsort(keys)
        return keys[order], order + 256

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into; a number above all tokens where it doesn't."""
        keys, made = self.pairs
        key = left << 32 | right
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where(keys[place] == key, made[place], len(self.tokens))

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Exact encoding of words: in each, the earliest merge first, from the left.

        All words take one merge a round together; finished ones drop out.
        """
        done: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        sizes = np.array([len(w) for w in words])
        place, sizes = np.flatnonzero(sizes), sizes[sizes > 0]
        while len(place):
            begins = np.cumsum(sizes) - sizes
            rank = np.full(len(ids), len(self.tokens))
            rank[:-1] = self.lookup(ids[:-1], ids[1:])
            rank[begins + sizes - 1] = len(self.tokens)
            best = np.minimum.reduceat(rank, begins)
            going = best < len(self.tokens)
            for i in np.flatnonzero(~going).tolist():
                done[place[i]] = ids[begins[i] : begins[i] + sizes[i]]
            taken = (rank == np.repeat(best, sizes)) & np.repeat(going, sizes)
            # In a row of overlapping places, as in "aaaa", every second one merges.
            first = np.flatnonzero(taken & ~np.append(False, taken[:-1]))
            spots = np.flatnonzero(taken)
            taken[spots] = (spots - first[np.searchsorted(first, spots, "right") - 1]) % 2 == 0
            keep = np.repeat(going, sizes) & ~np.append(False, taken[:-1])
            sizes = np.add.reduceat(keep, begins, dtype=np.int64)[going]
            ids, place = np.where(taken, rank, ids)[keep], place[going]
        return done

    def propose(self, word: bytes) -> list[int]:
        """Cut a word greedily into the longest tokens."""
        ids, reach, found, begin, size = self.ids, self.reach, [], 0, len(word)
        while begin < size:
            end = begin + reach.get(word[begin : begin + 3], 2)
            while (token := ids.get(word[begin:end])) is None:
                end -= 1
            found.append(token)
            begin += len(self.tokens[token])
        return found

    def compatible(self, left: np.ndarray, right: np.ndarray, bound: np.ndarray | None = None) -> np.ndarray:
        """Whether merging would leave the border between each two tokens alone.

        Undo the merges of both tokens from the last to the first. If at some
        stage the two parts at the border have a merge of their own that would
        have come earlier than the one just undone, it would have been taken.
        At equal rank the leftmost comes first, so one in the left token wins.
        ``bound`` limits the merges to those before it.
        """
        good = np.ones(len(left), bool)
        places, a, b = np.arange(len(left)), left, right
        bound = np.full(len(left), len(self.tokens)) if bound is None else bound
        while len(places):
            taken = self.lookup(a, b) < bound
            good[places[taken]] = False
            go_on = ~taken & (np.maximum(a, b) >= 256)
            places, a, b = places[go_on], a[go_on], b[go_on]
            undo_left = a > b
            bound = np.where(undo_left, a, b + 1)
            a, b = np.where(undo_left, self.parts[a, 1], a), np.where(undo_left, b, self.parts[b, 0])
        return good

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word."""
        known = self.remembered
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = [w for w in words if w not in known]
        if new:
            cuts = [[self.special[w]] if w in self.special else self.propose(w.encode()) for w in new]
            sizes = np.array([len(c) for c in cuts])
            flat = np.fromiter((t for c in cuts for t in c), np.int64, int(sizes.sum()))
            owner = np.repeat(np.arange(len(new)), sizes)
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            wrong = inside[~self.compatible(flat[inside], flat[inside + 1])]
            failing = np.unique(owner[wrong]).tolist()
            for i, exact in zip(failing, self.merge([new[i].encode() for i in failing]), strict=True):
                cuts[i] = exact
            known.update(zip(new, (np.array(c, "<u4") for c in cuts), strict=True))
        return [known[w] for w in words]

    def word_pattern(self) -> str:
        """The pattern that cuts a text into words, with special tokens whole.

        Contractions, letters, numbers and other marks, each with a space before
        it, and white space. A special token ends the text before it.
        """
        if any(s[:1].isalnum() or s[:1].isspace() for s in self.special):
            raise ValueError("special tokens must begin with a mark")
        special = "|".join(re.escape(s) for s in self.special) or "(?!)"
        return (
            rf"(?U)(?:{special})|'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+"
            rf"| ?(?:(?!{special})[^\s\p{{L}}\p{{N}}])+|\s+(?!(?!{special})\S)|\s+"
        )


def _take(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value up to each of ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def encode_words(vocabulary: Vocabulary, column: pa.Array) -> pa.Array:
    """Lists of words to token ids, packed as little-endian 32-bit numbers."""
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    words = column.flatten().dictionary_encode()
    tokens = vocabulary.encode_words(words.dictionary.to_pylist())
    lengths = np.array([len(t) for t in tokens], np.int64)
    flat = np.concatenate([np.zeros(0, "<u4"), *tokens])
    places = words.indices.to_numpy()
    ids = _take(flat, (np.cumsum(lengths) - lengths)[places], lengths[places])
    total = np.concatenate([[0], np.cumsum(lengths[places])])
    return _binary(ids, 4 * total[ends])


def decode_ids(vocabulary: Vocabulary, packed: pa.Array) -> pa.Array:
    """Packed token ids back to text; broken UTF-8 becomes U+FFFD."""
    begins, lengths, letters = vocabulary.letters
    texts = []
    for piece in _pieces(packed):
        ids = np.frombuffer(b"".join(piece), "<u4")
        total = np.concatenate([[0], np.cumsum(lengths[ids])])
        data = _take(letters, begins[ids], lengths[ids]).tobytes()
        ends = total[np.cumsum([len(p) // 4 for p in piece])].tolist()
        texts += [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends, strict=False)]
    return pa.array(texts, pa.string())


def encode_column(vocabulary: Vocabulary):
    """A column function: ``encode_words``."""

    @F.arrow_udf("binary")
    def encode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in lists:
            yield encode_words(vocabulary, column)

    return encode


def decode_column(vocabulary: Vocabulary):
    """A column function: ``decode_ids``."""

    @F.arrow_udf("string")
    def decode(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in column:
            yield decode_ids(vocabulary, packed)

    return decode


def recode_column(vocabulary: Vocabulary):
    """A column function: lists of words to their token ids and the text decoded from these.

    Both are done by one Python worker, so a task holds the vocabulary once.
    """

    @F.arrow_udf("struct<token_ids: binary, decoded: string>")
    def recode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in lists:
            packed = encode_words(vocabulary, column)
            yield pa.StructArray.from_arrays([packed, decode_ids(vocabulary, packed)], names=["token_ids", "decoded"])

    return recode


def _pieces(packed: pa.Array, rows: int = 200) -> Iterator[list[bytes]]:
    for begin in range(0, len(packed), rows):
        yield [v or b"" for v in packed.slice(begin, rows).to_pylist()]


def text_words(vocabulary: Vocabulary) -> Column:
    """The words of ``text`` that are encoded one by one; a null text has none."""
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(vocabulary.word_pattern()), F.lit(0))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, column: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text as packed 32-bit numbers; a null text has none."""
    return docs.withColumn(column, encode_column(vocabulary)(text_words(vocabulary)))


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text and digest both results.

    One row per document: doc_id, n_tokens, ids_sha256 (of the packed ids) and
    decoded_sha256 (of the decoded text in UTF-8). Null and empty texts have no tokens.
    """
    prepare(docs.sparkSession)
    vocabulary = Vocabulary.read(tokenizer_file)
    vocabulary.reach  # built here once, not by each worker
    coded = docs.select("doc_id", recode_column(vocabulary)(text_words(vocabulary)).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``token_digests`` of all of ``documents``, with the byte-level vocabulary of ``tokenizer_dir``.

    The folder defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
