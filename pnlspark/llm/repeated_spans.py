"""Passages that repeat across documents, found exactly and cut out of the later ones.

Every string of ``SPAN_BYTES`` bytes is judged: a document loses the bytes of each one
that also starts in a document with a smaller id. Sorting all suffixes would move fifty
bytes for every byte of text. Instead, the strings are dealt out by a short substring
that their content alone picks, the one with the least hash. Neighbouring strings mostly
pick the same one, so they travel as one passage, and equal strings always meet.

Of equal texts only the one with the smallest id is judged; the others lose everything.
Two exchanges follow. The first moves only four bytes for every picked substring and
finds those that different texts hold. The second moves the passages around these; they
are sorted by a hash, and neighbours are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspark.llm.shingles import LETTERS, POWERS, blocks, mixed, span_hashes
from pnlspark.sources.snapshot import materialize

SPAN_BYTES = 50
PICK_BYTES = 16
PICKED_TEXT_BYTES = 32 << 20  # of text whose picked substrings meet in one bucket
PASSAGE_BYTES = 12 << 20  # of passages in one bucket
PLACE_BITS = 24  # of a position within a block
HASHED_BYTES = 2 << 20  # of passages at once
DEALT_BYTES = 8 << 20  # of texts whose passages are compressed together


def picked_places(data: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` bytes of ``data``, where the substring they pick begins."""
    POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * POWERS.up[: len(data)], out=sums[1:])
    n = len(data) - PICK_BYTES + 1
    least = mixed((sums[PICK_BYTES:] - sums[:n]) * POWERS.down[:n])
    least = (least >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(n, dtype=np.uint64)
    width, reach = span - PICK_BYTES + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    return (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def picked_passages(texts: list[bytes], span: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The strings of ``span`` bytes of ``texts``, in passages that pick the same substring.

    Gives (data, firsts, lengths, owners, starts, picks): where each passage lies in
    ``data``, its text and its place in that text, and a hash of the picked substring.
    """
    for low, high in blocks(texts):
        joined = b"".join(texts[low:high])
        data = np.frombuffer(joined, np.uint8)
        begins = np.cumsum([0, *map(len, texts[low:high])])
        for cut in range(0, len(data) - span + 1, (1 << PLACE_BITS) - span):
            part = data[cut : cut + (1 << PLACE_BITS) - 1]
            places = picked_places(part, span)[: (1 << PLACE_BITS) - span]
            at = np.arange(cut, cut + len(places))
            owner = np.repeat(np.arange(high - low), np.diff(np.clip(begins, cut, cut + len(places))))
            whole = at + span <= begins[owner + 1]
            new = np.flatnonzero(np.diff(np.where(whole, places, -1), prepend=-2) | np.diff(owner, prepend=-1))
            lengths = np.diff(np.append(new, len(places))) + span - 1
            keep = whole[new]
            new, lengths = new[keep], lengths[keep]
            if len(new):
                pick = part[places[new][:, None] + np.arange(PICK_BYTES)].view(np.uint64)
                yield part, new, lengths, low + owner[new], at[new] - begins[owner[new]], mixed(mixed(pick[:, 0]) + pick[:, 1])


def short(picks: np.ndarray) -> np.ndarray:
    """The half of the hashes that does not choose their bucket."""
    return (picks >> np.uint64(32)).astype(np.uint32)


def bucket_of(picks: np.ndarray, buckets: int) -> np.ndarray:
    return (picks & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, its positions in order) of every bucket that occurs."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0]) if len(order) else order
    for a, b in zip(edges, [*edges[1:], len(order)]):
        yield int(bucket[order[a]]), order[a:b]


def packed_picks(texts: np.ndarray, picks: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """Short picks and the hashes of their texts as one row for each bucket. The picks of a
    text stand together."""
    packs = []
    for number, own in by_bucket(bucket):
        edges = np.flatnonzero(np.r_[True, np.diff(texts[own]) != 0])
        counts = np.diff(np.append(edges, len(own))).astype(np.int32)
        packs.append((number, texts[own[edges]].tobytes(), counts.tobytes(), picks[own].tobytes()))
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    columns = zip(*packs) if packs else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["bucket", "texts", "counts", "picks"])


def unpacked_picks(blobs: list[tuple[bytes, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """(texts, picks) of the rows of one bucket."""
    texts, counts, picks = (np.frombuffer(b"".join(c), kind) for c, kind in zip(zip(*blobs), (np.int64, np.int32, np.uint32)))
    return np.repeat(texts, counts), picks


def string_hashes(data: np.ndarray, lengths: np.ndarray, span: int) -> np.ndarray:
    """A hash of every string of ``span`` bytes of the passages in ``data``, in order."""
    found = [np.empty(0, np.uint64)]
    ends = np.cumsum(lengths)
    first = 0
    while first < len(lengths):
        begin = ends[first] - lengths[first]
        last = max(int(np.searchsorted(ends, begin + HASHED_BYTES)), first + 1)
        own = lengths[first:last]
        starts = gathered(np.cumsum(own) - own, own - span + 1)
        found.append(span_hashes(data[begin : ends[last - 1]], starts, starts + span))
        first = last
    return np.concatenate(found)


def equal_strings(data: np.ndarray, one: np.ndarray, other: np.ndarray, span: int) -> np.ndarray:
    """Whether the strings at two lists of starts are the same, byte by byte."""
    equal = np.ones(len(one), bool)
    for k in range(span):
        equal &= data[one + k] == data[other + k]
    return equal


def later_strings(data: np.ndarray, lengths: np.ndarray, ids: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, first, last) for runs of strings that a passage with a smaller id has too.

    ``data`` holds the passages one after the other; ``first`` and ``last`` count the
    passage's strings.
    """
    begins = np.cumsum(lengths) - lengths
    counts = lengths - span + 1
    starts = gathered(begins, counts)
    owner = np.repeat(np.arange(len(lengths)), counts)
    hashes = string_hashes(data, lengths, span)
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    order = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    if not len(order):
        return (np.empty(0, np.int64),) * 3
    edge = np.r_[True, ~equal_strings(data, starts[order[1:]], starts[order[:-1]], span)]
    group, own = np.cumsum(edge) - 1, ids[owner[order]]
    later = np.sort(order[own > np.minimum.reduceat(own, np.flatnonzero(edge))[group]])
    new = np.flatnonzero(np.r_[True, (np.diff(later) != 1) | (np.diff(owner[later]) != 0)]) if len(later) else np.empty(0, int)
    last = np.r_[new[1:], len(later)][: len(new)] - 1
    passage = owner[later[new]]
    before = np.cumsum(counts) - counts
    return passage, later[new] - before[passage], later[last] - before[passage]


def shared_picks(rows: DataFrame, buckets: int, span: int) -> DataFrame:
    """(version, picks): the picked substrings of each text that a different one holds too,
    as the signed halves of their hashes. A rare false one only sends a passage in vain."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            versions, texts = batch.column(0).to_numpy(), [t.as_py().encode() for t in batch.column(1)]
            for low, high in blocks(texts, DEALT_BYTES):
                found = [(owners, picks) for *_, owners, _, picks in picked_passages(texts[low:high], span)]
                if found:
                    owners, picks = map(np.concatenate, zip(*found))
                    yield packed_picks(versions[low + owners], short(picks), bucket_of(picks, buckets))

    def shared(blobs: list[tuple[bytes, ...]]) -> pa.RecordBatch:
        texts, picks = unpacked_picks(blobs)
        order = np.argsort(picks)
        edges = np.flatnonzero(np.r_[True, np.diff(picks[order]) != 0])
        held = texts[order]
        several = np.minimum.reduceat(held, edges) < np.maximum.reduceat(held, edges)
        own = order[np.repeat(several, np.diff(np.append(edges, len(order))))]
        own = own[np.argsort(texts[own], kind="stable")]
        return packed_picks(texts[own], picks[own], texts[own].view(np.uint64) % np.uint64(buckets))

    def by_text(blobs: list[tuple[bytes, ...]]) -> pa.RecordBatch:
        texts, picks = unpacked_picks(blobs)
        order = np.lexsort((picks, texts))
        texts, picks = texts[order], picks[order]
        new = np.r_[True, np.diff(texts) != 0]
        once = new | np.r_[True, np.diff(picks) != 0]
        texts, picks, new = texts[once], picks[once], np.flatnonzero(new[once])
        lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(picks)), pa.int32()), pa.array(picks.view(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(texts[new]), lists], names=["version", "picks"])

    packed = "bucket bigint, texts binary, counts binary, picks binary"
    dealt = rows.select("version", "text").mapInArrow(deal, packed)
    found = met_in_buckets(dealt, buckets).mapInArrow(lambda batches: map(shared, bucket_blobs(batches)), packed)
    return met_in_buckets(found, buckets).mapInArrow(lambda batches: map(by_text, bucket_blobs(batches)), "version bigint, picks array<int>")


def met_in_buckets(dealt: DataFrame, buckets: int) -> DataFrame:
    return dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket")


def bucket_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[bytes, ...]]]:
    """The rows of every bucket, from batches that are sorted by it, without the bucket."""
    held, now = [], None
    for batch in batches:
        for bucket, *blobs in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
            if held and bucket != now:
                yield held
                held = []
            now = bucket
            held.append(tuple(blob.as_py() for blob in blobs))
    if held:
        yield held


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN_BYTES) -> DataFrame:
    """(id, version, spans) of every document that loses bytes: ranges [start, end) of its
    text in UTF-8, which may overlap. ``version`` is the text's hash, for repeated ids.

    The ids must be whole numbers. Rows without an id lose nothing and take nothing.
    """
    text = F.col(text_col)
    rows = docs.filter(F.col(id_col).isNotNull() & (F.octet_length(text) >= span)).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("version"), text.alias("text")
    )
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    seen = rows.select("id", "version", F.octet_length("text").cast("long").alias("end"), F.sha2("text", 256).alias("digest"))
    firsts = seen.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("version").alias("version"))
    firsts = materialize(firsts, "first-copies")
    copies = seen.join(firsts.filter("first < last").select("digest", "first"), "digest").filter("id > first")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), "end")).alias("spans")
    copies = copies.select("id", "version", "end").distinct().select("id", "version", whole)

    picks = materialize(shared_picks(rows, total // PICKED_TEXT_BYTES + 1, span), "shared-picks")
    repeats = picks.agg(F.sum(F.size("picks"))).first()[0] or 0
    picks = firsts.select(F.col("first").alias("id"), "version").join(picks, "version")
    buckets = repeats * (2 * span - PICK_BYTES) // PASSAGE_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            texts = [t.as_py().encode() for t in batch.column(2)]
            for low, high in blocks(texts, DEALT_BYTES):
                lists = [batch.column(3)[k].values.to_numpy().view(np.uint32) for k in range(low, high)]
                wanted = np.repeat(np.arange(high - low, dtype=np.uint64) << np.uint64(32), [len(w) for w in lists])
                wanted = np.unique(wanted | np.concatenate(lists))
                held = defaultdict(list)
                for data, firsts, lengths, owners, starts, hashes in picked_passages(texts[low:high], span):
                    own = (owners.astype(np.uint64) << np.uint64(32)) | short(hashes)
                    kept = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own)
                    for bucket, own in by_bucket(bucket_of(hashes[kept], buckets)):
                        own = kept[own]
                        passage = data[gathered(firsts[own], lengths[own])].tobytes()
                        held[bucket].append((ids[low + owners[own]], versions[low + owners[own]], starts[own], lengths[own], passage))
                packs = []
                for own in held.values():
                    *places, data = zip(*own)
                    longs, ints = np.concatenate([*places[0], *places[1]]), np.concatenate([*places[2], *places[3]])
                    head = np.array([len(longs) // 2], "<i8").tobytes()
                    packs.append(packer.compress(head + longs.tobytes() + ints.astype("<i4").tobytes() + b"".join(data)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held.keys(), pa.int64()), pa.array(packs, pa.binary())], names=["bucket", "passages"]
                )

    def judge(blobs: list[tuple[bytes]]) -> pa.RecordBatch:
        unpacker = zstandard.ZstdDecompressor()
        ids, versions, starts, lengths, data = [], [], [], [], []
        for (blob,) in blobs:
            raw = unpacker.decompress(blob)
            n = int(np.frombuffer(raw, "<i8", 1)[0])
            longs, ints = np.frombuffer(raw, "<i8", 2 * n, 8), np.frombuffer(raw, "<i4", 2 * n, 8 + 16 * n)
            for held, part in zip((ids, versions, starts, lengths), (longs[:n], longs[n:], ints[:n], ints[n:])):
                held.append(part)
            data.append(np.frombuffer(raw, np.uint8, offset=8 + 24 * n))
        ids, versions, starts, lengths, data = map(np.concatenate, (ids, versions, starts, lengths, data))
        passage, first, last = later_strings(data, lengths.astype(np.int64), ids, span)
        return pa.RecordBatch.from_pydict(
            {
                "id": ids[passage],
                "version": versions[passage],
                "start": (starts[passage] + first).astype(np.int64),
                "end": (starts[passage] + last + span).astype(np.int64),
            }
        )

    dealt = rows.join(picks, ["id", "version"]).select("id", "version", "text", "picks").mapInArrow(deal, "bucket bigint, passages binary")
    found = met_in_buckets(dealt, buckets).mapInArrow(lambda batches: map(judge, bucket_blobs(batches)), "id bigint, version bigint, start bigint, end bigint")
    return found.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans")).union(copies)


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def remaining(data: bytes, cuts: list[tuple[int, int]]) -> bytes:
    """``data`` without the ranges in ``cuts``."""
    edges = [0, *(x for cut in cuts for x in cut), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def with_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN_BYTES) -> DataFrame:
    """(row, text, spans): every row of ``docs`` as a struct, its text (null: empty) and the
    ranges it loses, null if none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), text.alias("text"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("version")
    )
    return rows.join(repeated_spans(docs, id_col, text_col, span), ["id", "version"], "left").select("row", "text", "spans")


def span_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN_BYTES) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) of every row."""
    kind = docs.schema[id_col].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, cuts = text.as_py().encode(), merged(spans.as_py() or [])
                rows.append((len(data), sum(b - a for a, b in cuts), len(cuts), hashlib.sha256(remaining(data, cuts)).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = with_spans(docs.select(id_col, text_col), id_col, text_col, span).select(F.col(f"row.`{id_col}`").alias("id"), "text", "spans")
    return rows.mapInArrow(digests, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def drop_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN_BYTES) -> DataFrame:
    """``docs`` with each text's repeated passages cut out and all its columns.

    A character of which only some bytes repeat goes as a whole. Null texts stay null.
    """

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, lambda t, s: t if s is None else remaining(t.encode(), merged(list(s))).decode(errors="ignore"))

    rows = with_spans(docs.withColumn("__null", F.col(text_col).isNull()), id_col, text_col, span)
    text = F.when(F.col("row.__null"), None).when(F.col("spans").isNull(), F.col("text")).otherwise(cut("text", "spans"))
    return rows.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
