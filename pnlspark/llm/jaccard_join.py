"""Similar texts by the Jaccard similarity of their word shingles, with no link lost.

The shingles of every text are put into one global order, rare ones first. Two sets that
are similar enough must share a shingle among the first few of both, so these beginnings
form an inverted index: Spark joins the texts that have a shingle in common there. The
shingle's positions and the sizes of the sets bound the overlap that can still follow, and
pairs below the needed overlap are pruned there.

Texts that meet are not compared in all pairs but grouped step by step (see
:mod:`pnlspark.llm.linked_groups`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspark.llm.linked_groups import (
    distinct_sets,
    encoded,
    held_by_several,
    least_overlap,
    linked_groups,
    name_groups,
    set_mark,
    set_outline,
)
from pnlspark.llm.shingles import shingle_lists
from pnlspark.sources.snapshot import materialize

SHINGLE_WORDS = 5
PERCENT = 80
COMMON_SHINGLES = 50_000
COUNTED_AT_ONCE = 3_000_000


def common_shingles(docs: DataFrame, words: int, text_col: str = "text", most: int = COMMON_SHINGLES) -> np.ndarray:
    """Up to ``most`` of the commonest shingles, the rarer first.

    Every task counts its shingles and reports those that several of its texts hold. The
    list only orders the sets; any list gives the same links.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            values = np.concatenate(held) if held else np.empty(0, np.uint64)
            held.clear()
            values.sort()
            often = np.unique(values[3:][values[3:] == values[:-3]])
            seen = np.searchsorted(values, often, "right") - np.searchsorted(values, often)
            return pa.RecordBatch.from_pydict({"shingle": often.view(np.int64), "seen": seen.astype(np.int64)})

        size = 0
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                for found in shingle_lists(encoded(batch.column(0).slice(low, 1000)), words):
                    held.append(np.unique(found))
                    size += len(held[-1])
                    if size >= COUNTED_AT_ONCE:
                        yield flush()
                        size = 0
        yield flush()

    seen = docs.select(F.col(text_col).alias("text")).mapInArrow(counts, "shingle bigint, seen bigint")
    top = seen.groupBy("shingle").agg(F.sum("seen").alias("seen")).orderBy(F.desc("seen"), "shingle").limit(most)
    return np.array([row.shingle for row in top.collect()], np.int64).view(np.uint64)[::-1]


def ordered_beginnings(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n, digest, mark, outline, path): every text's set size, a digest and the mark of its set
    and its first shingles in the global order, as many as a similar set must meet."""
    common = common_shingles(docs, words, text_col)
    by_value = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[by_value], by_value.astype(np.uint64)))
    kind = docs.schema[id_col].dataType.simpleString()

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ranks = shared.value
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                sizes, digests, marks, outlines, paths = [], [], [], [], []
                for found in shingle_lists(encoded(part.column(1)), words):
                    own = np.unique(found)
                    n = len(own)
                    sizes.append(n)
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    marks.append(set_mark(own))
                    outlines.append(set_outline(own))
                    if len(values):
                        at = np.minimum(np.searchsorted(values, own), len(values) - 1)
                        often = values[at] == own
                        own = np.concatenate([own[~often], own[often][np.argsort(ranks[at[often]])]])
                    paths.append(own[: n - -(-percent * n // 100) + 1].view(np.int64) if n else own.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(marks, pa.list_(pa.int64())),
                        pa.array(outlines, pa.binary()),
                        pa.array(paths, pa.list_(pa.int64())),
                    ],
                    names=["id", "n", "digest", "mark", "outline", "path"],
                )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(beginnings, f"id {kind}, n bigint, digest binary, mark array<bigint>, outline binary, path array<bigint>")


def similar_components(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component) of every row: the smallest id that links lead to.

    Two texts are linked when their intersection is at least ``percent`` percent of their
    union. Texts without words, null ones included, are linked with nothing. A row whose
    id is null can belong to a component but never names one; alone it has a null one.
    """
    sets = materialize(ordered_beginnings(docs, words, percent, id_col, text_col), "shingle-paths")
    first, roots = distinct_sets(sets)
    steps = roots.select("id", "n", F.posexplode("path").alias("at", "key"))
    held = materialize(held_by_several(steps, "key"), "shared-shingles")

    def possible(x: str, y: str) -> Column:
        """Whether the needed overlap can follow from the common shingle on."""
        needed = least_overlap(F.col(f"{x}.n"), F.col(f"{y}.n"), percent)
        return (F.col(f"{x}.n") - F.col(f"{x}.at") >= needed) & (F.col(f"{y}.n") - F.col(f"{y}.at") >= needed)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return name_groups(sets, first, linked_groups(held, sets, texts, words, percent, possible))


def drop_similar(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of every component of similar texts, and all its columns.

    The row with the smallest id stays. Texts without words and rows without an id all
    stay, as do rows that repeat the id of the row that stays.
    """
    groups = similar_components(docs, words, percent, id_col, text_col)
    dropped = groups.filter("n_shingles > 0 and id is not null and component <> id").select(F.col("id").alias("__id")).distinct()
    return docs.join(dropped, docs[id_col] == F.col("__id"), "left_anti")
