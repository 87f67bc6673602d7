"""Near duplicates by MinHash with tensored tables.

A pair of texts is found when it agrees in one of many table keys, each made of six
minimal hashes. The keys are not hashed one by one: there are two small collections of
entries of three minimal hashes each, and every entry of the first is combined with every
entry of the second. So 13 + 13 entries, or 78 minimal hashes, fill 169 tables that would
take 1,014 otherwise. Entries that no other text has are dropped before they are combined.

Texts that meet in a table are only candidates. Links are confirmed on the whole sets of
shingles, and a table key that many texts share is never expanded into all their pairs
(see :mod:`pnlspark.llm.linked_groups`).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspark.llm.linked_groups import distinct_sets, encoded, held_by_several, linked_groups, name_groups, set_mark, set_outline
from pnlspark.llm.shingles import BASE, mixed, shingle_lists
from pnlspark.sources.snapshot import materialize

SHINGLE_WORDS = 5
PERCENT = 80
HASHES_PER_ENTRY = 3
MISSED = 1e-5


def entries_needed(percent: int, missed: float = MISSED) -> int:
    """Entries per collection so that a pair of this similarity is missed with at most this
    probability. A pair is found when both collections have an entry in common."""
    agree = (percent / 100) ** HASHES_PER_ENTRY
    return 1 if agree >= 1 else max(1, math.ceil(math.log(missed / 2) / math.log(1 - agree)))


def minimal_hashes(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """The smallest value of every hash function over every set, one row per set; no set is empty."""
    seeds = mixed(np.arange(1, 2 * hashes + 1, dtype=np.uint64))
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    least = [np.minimum.reduceat((values ^ seeds[k]) * (seeds[hashes + k] | np.uint64(1)), starts) for k in range(hashes)]
    return np.stack(least, axis=1)


def hash_collections(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n, digest, mark, outline, entries): every text's set size, digest and mark and the
    entries of both collections, one after the other. Texts without words have none."""
    count = 2 * entries_needed(percent)
    kind = docs.schema[id_col].dataType.simpleString()

    def collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                sets = [np.unique(found) for found in shingle_lists(encoded(part.column(1)), words)]
                full = [s for s in sets if len(s)]
                entries = iter(())
                if full:
                    least = minimal_hashes(full, count * HASHES_PER_ENTRY).reshape(len(full), count, HASHES_PER_ENTRY)
                    joined = least[:, :, 0]
                    for k in range(1, HASHES_PER_ENTRY):
                        joined = mixed(joined * np.uint64(BASE) + least[:, :, k])
                    entries = iter(joined.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([set_mark(s) for s in sets], pa.list_(pa.int64())),
                        pa.array([set_outline(s) for s in sets], pa.binary()),
                        pa.array([next(entries) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["id", "n", "digest", "mark", "outline", "entries"],
                )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(collections, f"id {kind}, n bigint, digest binary, mark array<bigint>, outline binary, entries array<bigint>")


def table_keys(sets: DataFrame, per_collection: int) -> DataFrame:
    """(key, id, n): the keys that several sets share, from all pairs of one entry of each collection."""
    entries = sets.select("id", "n", F.posexplode("entries").alias("at", "entry"))
    entries = materialize(held_by_several(entries, "at", "entry"), "shared-entries")
    first = entries.filter(F.col("at") < per_collection)
    second = entries.filter(F.col("at") >= per_collection).toDF(*(f"{c}_2" for c in entries.columns))
    pairs = first.join(second, F.col("id") == F.col("id_2"))
    keys = pairs.select(F.xxhash64("at", "entry", "at_2", "entry_2").alias("key"), "id", "n")
    return held_by_several(keys, "key")


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component) of every row: the smallest id that links lead to.

    Two texts are linked when their intersection is at least ``percent`` percent of their
    union; a pair at this very share is missed with a probability of at most 1 in 100,000,
    more similar ones less often. Texts without words, null ones included, are linked with
    nothing. A row whose id is null can belong to a component but never names one; alone
    it has a null one.
    """
    sets = materialize(hash_collections(docs, words, percent, id_col, text_col), "hash-collections")
    first, roots = distinct_sets(sets)
    held = materialize(table_keys(roots, entries_needed(percent)), "table-keys")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return name_groups(sets, first, linked_groups(held, sets, texts, words, percent))
