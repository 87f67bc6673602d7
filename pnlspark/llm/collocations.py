"""Phrases whose words belong together, from exact counts of all phrases in a corpus.

Every word begins a suffix of at most four words, cut off where its sentence part ends.
Together the suffixes form a tree: each phrase is a node, and it occurs as often as the
leaves below it in sum. The tree is built in parts: the first words of the suffixes are
dealt into groups that fit a memory budget, and a word that is too frequent for one group
is lengthened by its second word and dealt over several. Each group's subtree is built on
its own, and where a word was dealt over several groups their totals are added up.

Suffixes are cut before the first pair of words that is too rare to be part of a result.
The pairs that are frequent enough are known from a first count, and told apart by a bit
table of fixed size; when the table fills up, more suffixes stay long, with equal results.

What a block of texts has for a group travels as one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlspark.llm.shingles import BASE, blocks, mixed, span_hashes
from pnlspark.sources.snapshot import materialize

LONGEST = 4
LEAST = 30
PERCENT_WITHIN = 80
MOST_PER_LANGUAGE = 2_000
NO_LANGUAGE = "und"
GROUP_BYTES = 4 << 20
TABLE_LONGS = 1 << 20
BLOCK_BYTES = 4 << 20
HASHED_WORDS = 1 << 17

ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every word, some at a time, as each byte between them takes 16 bytes of memory."""
    out = np.empty(len(starts), np.uint64)
    for k in range(0, len(starts), HASHED_WORDS):
        part = slice(k, k + HASHED_WORDS)
        low = starts[k]
        out[part] = span_hashes(data[low : ends[part][-1]], starts[part] - low, ends[part] - low)
    return out


class Words:
    """The words of a block of texts: where they lie, which text each is in, and ``pair``,
    whether the next word follows in the same part of a sentence, after one space."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        texts = [re.sub(rb"[ \t]+", b" ", text) for text in texts]
        self.text = b"\n".join([*texts, b""]).lower()
        data = np.frombuffer(self.text, np.uint8)
        ends = ENDS[data]
        edges = np.flatnonzero(np.diff(ends | (data == 0x20), prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        part = np.cumsum(ends, dtype=np.int32)[self.starts]
        self.pair = np.diff(part, append=-1) == 0
        self.row = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, side="right")
        names = [lang.encode() for lang in languages]
        joined = np.frombuffer(b"".join(names) or b" ", np.uint8)
        sizes = np.cumsum([0, *(len(name) for name in names)])
        self.word = word_hashes(data, self.starts, self.ends)
        spoken = span_hashes(joined, sizes[:-1], sizes[1:])[self.row]
        self.first = mixed(spoken * np.uint64(BASE) + self.word)

    def longer(self, hashes: np.ndarray, by: int) -> np.ndarray:
        """The hashes of phrases from the hashes of these without their last word, ``by`` words on."""
        return mixed(hashes * np.uint64(BASE) + np.r_[self.word[by:], np.zeros(min(by, len(hashes)), np.uint64)])


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    for batch in batches:
        texts = [(text.as_py() or "").encode() for text in batch.column(0)]
        languages = [NO_LANGUAGE if lang is None else lang for lang in batch.column(1).to_pylist()]
        for low, high in blocks(texts, BLOCK_BYTES):
            yield Words(texts[low:high], languages[low:high]), languages[low:high]


def _by_group(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list, list[list[bytes]]]]:
    """The first ``keys`` columns and the pieces in the others of rows that follow each other
    with equal keys."""
    key, pieces = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:keys] != key:
                if pieces:
                    yield key, pieces
                key, pieces = row[:keys], [[] for _ in row[keys:]]
            for held, piece in zip(pieces, row[keys:]):
                held.append(piece)
    if pieces:
        yield key, pieces


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit for each ``phrase``; few others share a bit with one."""
    slot = F.shiftrightunsigned("phrase", 64 - (TABLE_LONGS.bit_length() - 1)).alias("slot")
    bit = F.expr("shiftleft(1L, cast(phrase & 63 as int))")
    filled = phrases.groupBy(slot).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(TABLE_LONGS, np.int64)
    table[filled["slot"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint64)


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - (len(table).bit_length() - 1))
    return (table[slot.astype(np.int64)] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_phrases(texts: DataFrame, least: int, groups: int) -> DataFrame:
    """(phrase, seen): the hashes of all words and pairs of words found often enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // groups for k in range(1, groups)], np.uint64)
        for words, _ in _word_blocks(batches):
            pairs = words.longer(words.first, 1)[words.pair]
            phrase, seen = np.unique(np.concatenate([words.first, pairs]), return_counts=True)
            cuts = np.searchsorted(phrase, edges)
            parts = [[piece.tobytes() for piece in np.split(column, cuts)] for column in (phrase, seen)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(groups), pa.int64()), *(pa.array(p, pa.binary()) for p in parts)], names=["group", "phrases", "seen"]
            )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pieces in _by_group(batches, 1):
            phrases, seen = (np.frombuffer(b"".join(column), np.int64) for column in pieces)
            order = np.argsort(phrases)
            phrases = phrases[order]
            begins = np.flatnonzero(np.diff(phrases, prepend=~phrases[:1]))
            if len(begins):
                total = np.add.reduceat(seen[order], begins)
                often = total >= least
                yield pa.RecordBatch.from_pydict({"phrase": phrases[begins[often]], "seen": total[often]})

    counted = texts.mapInArrow(count, "group bigint, phrases binary, seen binary")
    dealt = counted.repartition(groups, "group").sortWithinPartitions("group")
    return materialize(dealt.mapInArrow(add_up, "phrase bigint, seen bigint"), "frequent-phrases")


def suffixes(texts: DataFrame, least: int, longest: int, groups: int) -> DataFrame:
    """(group, lang, suffixes, seen, rare): the suffixes that a block of texts has for a group,
    one per line, how often it has each, and the number of its words that are too rare."""
    frequent = frequent_phrases(texts, least, groups)
    sc = texts.sparkSession.sparkContext
    shared = sc.broadcast(_bit_table(frequent))
    too_large = sc.broadcast(_bit_table(frequent.filter(F.col("seen") > GROUP_BYTES // 8)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for words, languages in _word_blocks(batches):
            names, lang = np.unique(np.array(languages, object), return_inverse=True)
            known = _in_table(table, words.first)
            pair = words.longer(words.first, 1)
            goes_on = words.pair & _in_table(table, pair)
            group = np.where(known & goes_on & _in_table(too_large.value, words.first), pair, words.first) % np.uint64(groups)
            phrase, size = words.first, np.zeros(len(known), np.int64)
            alive = known
            for k in range(1, longest):
                alive = alive & np.r_[goes_on[k - 1 :], np.zeros(min(k - 1, len(alive)), bool)]
                phrase = np.where(alive, words.longer(phrase, k), phrase)
                size += alive
            at = np.flatnonzero(known)
            _, one, seen = np.unique(phrase[at], return_index=True, return_counts=True)
            at = at[one]
            place = lang[words.row[at]] * groups + group[at].astype(np.int64)
            order = np.argsort(place, kind="stable")
            at, seen, place = at[order], seen[order], place[order]
            found = [words.text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at + size[at]].tolist())]
            edges = np.r_[np.flatnonzero(np.diff(place, prepend=-1)), len(place)].tolist()
            places = place[edges[:-1]]
            spans = list(zip(edges, edges[1:]))
            rare = np.bincount(lang[words.row[~known]], minlength=len(names))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.r_[places % groups, np.zeros(len(names), np.int64)]),
                    pa.array([*names[places // groups], *names], pa.string()),
                    pa.array([b"\n".join(found[a:b]) for a, b in spans] + [None] * len(names), pa.binary()),
                    pa.array([seen[a:b].tobytes() for a, b in spans] + [None] * len(names), pa.binary()),
                    pa.array(np.r_[np.zeros(len(places), np.int64), rare]),
                ],
                names=["group", "lang", "suffixes", "seen", "rare"],
            )

    return texts.mapInArrow(cut, "group bigint, lang string, suffixes binary, seen binary, rare bigint")


def subtree_totals(text: bytes, seen: np.ndarray, least: int, longest: int) -> tuple[list[bytes], np.ndarray]:
    """The phrases and totals of the nodes of a tree from its leaves, one suffix per line.

    The leaves are sorted by the path that leads to them, so that those below a node follow
    each other. Nodes of more than one word are left out when too rare.
    """
    data = np.frombuffer(text, np.uint8)
    ends = np.r_[np.flatnonzero((data == 0x20) | (data == 0x0A)), len(data)]
    starts = np.r_[0, ends[:-1] + 1]
    first = np.r_[0, np.flatnonzero(data[ends[:-1]] == 0x0A) + 1, len(starts)]
    hashes = word_hashes(data, starts, ends)
    paths = [np.ones(len(seen), np.uint64)]
    for depth in range(longest):
        at = np.minimum(first[:-1] + depth, len(starts) - 1)
        longer = mixed(paths[-1] * np.uint64(BASE) + hashes[at])
        paths.append(np.where(first[:-1] + depth < first[1:], longer, np.uint64(0)))
    order = np.lexsort(paths[:0:-1])
    seen = seen[order]
    phrases, totals = [], []
    for depth, path in enumerate(paths[1:]):
        path = path[order]
        begins = np.flatnonzero(np.diff(path, prepend=~path[:1]))
        total = np.add.reduceat(seen, begins)
        kept = (path[begins] != 0) & ((total >= least) | (depth == 0))
        word = first[order[begins[kept]]]
        phrases.extend(text[a:b] for a, b in zip(starts[word].tolist(), ends[word + depth].tolist()))
        totals.append(total[kept])
    return phrases, np.concatenate(totals)


def phrase_counts(texts: DataFrame, least: int = LEAST, longest: int = LONGEST, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(lang, phrase, n_words, seen) of every phrase of up to ``longest`` words that occurs at
    least ``least`` times in its language; the phrase "" has the number of all words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, lang), (leaves, seen) in _by_group(batches, 2):
            phrases, totals = subtree_totals(b"\n".join(leaves), np.frombuffer(b"".join(seen), np.int64), least, longest)
            found = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(totals)]
            yield pa.RecordBatch.from_arrays(found, names=["lang", "phrase", "seen"])

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // group_bytes
    found = materialize(suffixes(texts, least, longest, groups), "suffixes")
    dealt = found.filter("suffixes is not null").select("group", "lang", "suffixes", "seen")
    dealt = dealt.repartition(groups, "group", "lang").sortWithinPartitions("group", "lang")
    nodes = materialize(dealt.mapInArrow(build, "lang string, phrase string, seen bigint"), "subtree-nodes")
    counts = nodes.groupBy("lang", "phrase").agg(F.sum("seen").alias("seen")).filter(F.col("seen") >= least)
    # Words that are too rare for the table of phrases still count as words of their language.
    words = nodes.filter(~F.contains("phrase", F.lit(" "))).select("lang", "seen").union(found.select("lang", F.col("rare").alias("seen")))
    counts = counts.union(words.groupBy("lang").agg(F.sum("seen").alias("seen")).select("lang", F.lit(""), "seen"))
    n_words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return counts.select("lang", "phrase", n_words.alias("n_words"), "seen")


def collocations(
    docs: DataFrame,
    least: int = LEAST,
    most: int = MOST_PER_LANGUAGE,
    percent_within: int = PERCENT_WITHIN,
    group_bytes: int = GROUP_BYTES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases that stick together most.

    A phrase of two to four words that occurs ``a`` >= ``least`` times is cut where it holds
    together least: ``l`` and ``r`` count the parts on both sides, and the score is
    2,000,000 * a / (l + r), rounded down. A phrase is left out when a longer one has it
    ``percent_within`` percent of the time. ``n`` counts all words of the language. A null
    language counts as "und", a null text as empty.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = materialize(phrase_counts(texts, least, group_bytes=group_bytes), "phrase-counts")
    words = F.split("phrase", " ")
    candidates = counts.filter("n_words >= 2").select("lang", "phrase", "n_words", words.alias("words"), F.col("seen").alias("a"))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("n_words") - F.col("k")), " ").alias("right"),
    )
    part = counts.select("lang", "phrase", "seen")
    cuts = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    within = candidates.filter("n_words >= 3").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
    within = within.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)))
    within = within.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(within, ["lang", "phrase"], "left").filter(
        F.expr(f"longer is null or cast(longer as decimal(19,0)) * 100 < cast(a as decimal(19,0)) * {percent_within}")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    total = counts.filter("n_words = 0").select("lang", F.col("seen").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
