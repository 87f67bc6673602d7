"""Packing token sequences as a cutting-stock problem, solved by column generation.

Documents are tokenised once and cut into pieces: full sequences, a middle piece whose
length is a multiple of ``UNIT`` and a short tail. Only the histogram of piece lengths,
which has a fixed size, reaches the driver. There a linear program chooses how often each
pattern of lengths fills a sequence; a knapsack over the program's prices finds the next
useful pattern until none is left. The patterns are rounded down, what they leave over is
packed first-fit, and the pieces of each length, ranked in Spark, take the patterns'
places in order.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pnlspark.llm.bpe import packed
from pnlspark.sources.snapshot import materialize

SEQUENCE_TOKENS = 2048
UNIT = 64
LONG_BLANK = 100_000
END_OF_DOCUMENT = 1
# How byte-level tokenizers split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Ids of texts by a byte-level tokenizer, given its JSON file's content.

    The file's vocabulary, whose ids follow the order of its merges, runs in the tiktoken
    library, which gives the same ids in a fraction of the time. Texts that hold a special
    token's string or very much white space in a row, where that library gives up, go to the
    tokenizer itself.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocab = {t: i for t, i in json.loads(spec)["model"]["vocab"].items() if t not in self.specials}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items()}
        self.fast = tiktoken.Encoding("documents", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.specials) or longest_blank(text) >= LONG_BLANK:
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return packed(self.fast.encode_ordinary(text))


def longest_blank(text: str) -> int:
    """The length of the longest run of white space, or 0 where it can't be a long one."""
    return max((len(m[0]) for m in re.finditer(r"\s+", text)), default=0) if len(text) >= LONG_BLANK else 0


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, those from 256 on for the other bytes in order."""
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


_encoders: dict[str, TextEncoder] = {}


def encoder(spec: str) -> TextEncoder:
    """The worker's encoder of ``spec``, built once."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(spec)
    return _encoders[key]


def cut(n_tokens: int, size: int = SEQUENCE_TOKENS, unit: int = UNIT) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, a multiple of ``unit``, a tail."""
    full, rest = divmod(n_tokens, size)
    pieces = [(k * size, size) for k in range(full)]
    for length in (rest - rest % unit, rest % unit):
        if length:
            pieces.append((n_tokens - rest, length))
            rest -= length
    return pieces


def cut_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens) of every piece of every row.

    A document is its text's ids and an end-of-document id; a null text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens"]
    end = packed([END_OF_DOCUMENT])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                owners, rows = [], []
                for k, text in enumerate(part.column(1)):
                    ids = memoryview(coder.encode(text.as_py() or "") + end)
                    n = len(ids) // 4
                    for start, length in cut(n):
                        owners.append(k)
                        rows.append((start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), n))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owners, pa.int64())), *columns], names=["id", *names])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(pieces, f"id {kind}, " + ", ".join(f"{n} bigint" for n in names))


def best_pattern(lengths: np.ndarray, prices: np.ndarray, limits: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """The multiset of lengths within ``size`` with the highest total price.

    A knapsack by dynamic programming. No length is taken more often than its limit; an
    item type is doubled (1, 2, 4, ... pieces at once) to keep the steps few.
    """
    value = np.zeros(size + 1)
    steps = []
    for k, length in enumerate(lengths):
        left, times = int(min(limits[k], size // length)), 1
        while left > 0 and prices[k] > 0:
            times = min(times, left)
            weight = times * length
            offer = value[:-weight] + times * prices[k] if weight <= size else value[:0]
            taken = np.zeros(size + 1, bool)
            taken[weight:] = offer > value[weight:] + 1e-12
            value[weight:] = np.maximum(value[weight:], offer)
            steps.append((k, times, weight, taken))
            left -= times
            times *= 2
    pattern, room = np.zeros(len(lengths), np.int64), size
    for k, times, weight, taken in reversed(steps):
        if taken[room]:
            pattern[k] += times
            room -= weight
    return pattern, float(value[size])


def solve_patterns(lengths: np.ndarray, counts: np.ndarray, size: int, rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often each is used, as a fraction, to place all pieces.

    Column generation with a revised simplex: the basis starts with one pattern per length
    and each round swaps in the pattern that the knapsack prices highest.
    """
    basis = np.diag(size // lengths).astype(float)  # a column per pattern
    inverse = np.linalg.inv(basis)
    use = inverse @ counts
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        pattern, value = best_pattern(lengths, prices, counts, size)
        if value <= 1 + 1e-6:
            break
        change = inverse @ pattern
        rising = change > 1e-9
        if not rising.any():
            break
        ratios = np.where(rising, use / np.where(rising, change, 1), np.inf)
        leaves = int(np.argmin(ratios))
        basis[:, leaves] = pattern
        inverse = np.linalg.inv(basis)
        use = np.maximum(inverse @ counts, 0)
    return np.rint(basis.T).astype(np.int64), use


def first_fit(lengths: np.ndarray, counts: np.ndarray, size: int) -> list[np.ndarray]:
    """Patterns for the few pieces left over, longest first, each filled as far as it goes."""
    left, patterns = counts.copy(), []
    while left.any():
        pattern, room = np.zeros(len(lengths), np.int64), size
        for k in np.argsort(-lengths):
            pattern[k] = min(left[k], room // lengths[k])
            room -= pattern[k] * lengths[k]
        patterns.append(pattern)
        left = left - pattern
    return patterns


def plan_sequences(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> dict[int, np.ndarray]:
    """Where the pieces of every length go: rows (first rank, pieces a sequence, first
    sequence, offset) in order of rank.

    The pieces of a length with ranks from a row's first rank on fill that row's places,
    as many in each sequence as it says, one sequence after the other.
    """
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[x] for x in lengths.tolist()], np.int64)
    if not len(lengths):
        return {}
    patterns, use = solve_patterns(lengths, counts, size)
    plan: list[tuple[np.ndarray, int]] = []
    left = counts.copy()
    for pattern, times in zip(patterns, np.floor(use + 1e-6).astype(np.int64)):
        held = pattern > 0
        times = int(min(times, (left[held] // pattern[held]).min())) if held.any() else 0
        if times:
            plan.append((pattern, times))
            left = left - times * pattern
    plan += [(pattern, 1) for pattern in first_fit(lengths, left, size)]

    places: dict[int, list] = {x: [] for x in lengths.tolist()}
    ranks, sequence = np.zeros(len(lengths), np.int64), 0
    for pattern, times in plan:
        offset = 0
        for k in np.flatnonzero(pattern):
            places[int(lengths[k])].append((ranks[k], pattern[k], sequence, offset))
            ranks[k] += times * pattern[k]
            offset += pattern[k] * lengths[k]
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def with_ranks(pieces: DataFrame, buckets: int = 64) -> DataFrame:
    """``pieces`` with ``rank``, from 0 without gaps among the pieces of a length.

    Pieces are ranked within buckets of their id's hash, after the buckets before, so a
    common length is ranked by many tasks.
    """
    bucket = F.pmod(F.xxhash64("id", "start"), F.lit(buckets))
    dealt = pieces.withColumn("bucket", bucket)
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "bucket").count()
    first = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("id", "start", "ids_crc32")
    ranked = dealt.withColumn("within", F.row_number().over(within) - 1)
    # At most one row for each of 2,048 lengths and each bucket.
    return ranked.join(F.broadcast(first), ["length", "bucket"]).withColumn("rank", F.col("first") + F.col("within")).drop("bucket", "first", "within")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens, sequence_id, offset) of every piece.

    Every id of every document lies in exactly one piece, and the pieces of a sequence
    follow each other without gaps from offset 0. Rows that repeat an id are packed as
    documents of their own. An empty table gives no pieces.
    """
    pieces = materialize(cut_documents(docs, tokenizer_file, id_col, text_col), "token-pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.sparkContext.broadcast(plan_sequences(histogram))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
            sequences, offsets = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                rows = places.value[int(length)]
                row = rows[np.searchsorted(rows[:, 0], ranks[own], side="right") - 1]
                sequence, nth = np.divmod(ranks[own] - row[:, 0], row[:, 1])
                sequences[own] = row[:, 2] + sequence
                offsets[own] = row[:, 3] + nth * length
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequences), pa.array(offsets)], names=[*names, "sequence_id", "offset"]
            )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return with_ranks(pieces).select(*names, "rank").mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")
