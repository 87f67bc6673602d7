"""A quality classifier that asks which texts a document compresses like.

One Zstandard dictionary is built from good labelled texts and one from bad ones. Every
text is compressed with each, in short pieces, so a long text cannot lean on itself; the
difference of the two sizes, divided by the text's size without a dictionary, says which
kind it resembles. A logistic curve fitted to labelled texts that the dictionaries have
not seen turns the difference into a probability, given how compressible the text is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 6000
DICTIONARY_BYTES = 256 << 10
SAMPLE_CHARS = 32_000  # read of each labelled text for fitting; scoring reads whole texts
PIECE_BYTES = 512
FRAME_BYTES = 6  # header of a compressed piece
LEVEL = 3


def crc_fold(id_col: str, folds: int = 5):
    """The remainder of the CRC-32 of the id written as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


@dataclass(frozen=True)
class Compressors:
    """The sizes of a text under a dictionary of good and one of bad texts."""

    good: bytes
    bad: bytes

    def open(self):
        """A function from a text to its measures: the difference and its compressibility."""

        def packer(content: bytes) -> zstandard.ZstdCompressor:
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(dict_data=raw, write_content_size=False)

        plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        packers = (packer(self.good), packer(self.bad), plain) if self.good and self.bad else (plain, plain, plain)

        def measures(text: str) -> tuple[float, float]:
            data = text.encode()
            if not data:
                return 0.0, 0.0
            pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
            good, bad, own = (sum(len(p.compress(x)) - FRAME_BYTES for x in pieces) for p in packers)
            return (bad - good) / max(own, 1), own / len(data)

        return measures


@dataclass(frozen=True)
class QualityModel:
    compressors: Compressors
    weights: tuple[float, float, float]

    def probability(self, measures: np.ndarray) -> np.ndarray:
        return logistic(measures.reshape(-1, 2) @ self.weights[:2] + self.weights[2])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of the columns of ``x`` and the intercept, by Newton's method."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1
    rows = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = logistic(rows @ w)
        gradient = rows.T @ (p - y) / len(y) + penalty * w
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows / len(y) + penalty * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    weights = w[:-1] / scale
    return np.append(weights, w[-1] - weights @ mean)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_LABELLED,
) -> DataFrame:
    """(text, label) of at most ``max_rows`` documents labelled 1 (good) or 0 (bad).

    The ids are picked by their hash, evenly from all labelled ones, before the documents
    are read, so the ids that are broadcast are never more than ``max_rows``. Other
    labels, null ids and labels without a document are left out.
    """
    ids = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    grain = 1 << 30
    share = min(1.0, max_rows / max(ids.count(), 1))
    picked = ids.filter(F.pmod(F.xxhash64("id"), F.lit(grain)) < int(share * grain)).limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text"))
    return texts.join(F.broadcast(picked), "id").select(F.coalesce("text", F.lit("")).alias("text"), "label")


def fit(labelled: DataFrame) -> QualityModel:
    """Fit the model to a :func:`labelled_sample`, which is read to the driver.

    Half of it makes the dictionaries and half the curve. Labels of one kind only, or
    none at all, give a model that answers the share of good rows, or 0.5.
    """
    sample = sorted(labelled.collect(), key=lambda r: (zlib.crc32(r.text.encode()), r.text, r.label))
    if len({r.label for r in sample}) < 2:
        share = sum(r.label for r in sample) / len(sample) if sample else 0.5
        share = min(max(share, 0.01), 0.99)
        return QualityModel(Compressors(b"", b""), (0.0, 0.0, float(np.log(share / (1 - share)))))

    def content(label: int) -> bytes:
        """Pieces of one length from as many texts as fit, each from a place that depends on
        the text, so neither long texts nor beginnings fill a dictionary."""
        texts = [r.text.encode() for r in sample[::2] if r.label == label and r.text]
        each = max(DICTIONARY_BYTES // max(len(texts), 1), 256)
        starts = [zlib.crc32(t) % (max(len(t) - each, 0) + 1) for t in texts]
        return b"\n".join(t[at : at + each] for t, at in zip(texts, starts))[:DICTIONARY_BYTES]

    compressors = Compressors(content(1), content(0))
    measures = compressors.open()
    held = sample[1::2]
    weights = fit_logistic(np.array([measures(r.text) for r in held]), np.array([r.label for r in held], float))
    return QualityModel(compressors, tuple(weights))


def score_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row: the probability that its whole text is good.

    A null text counts as empty; both measures of an empty text are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measures = shared.value.compressors.open()
        for batch in batches:
            found = np.array([measures(text.as_py() or "") for text in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.probability(found), pa.float64())], names=["id", "score"]
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scores, f"id {kind}, score double")


def filter_documents(docs: DataFrame, model: QualityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose score is below ``threshold``, with all their columns.

    The score is computed beside each row, so nothing is joined or shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measures = shared.value.compressors.open()
        for texts in batches:
            found = np.array([measures(text or "") for text in texts], float)
            yield pd.Series(shared.value.probability(found))

    return docs.filter(score(F.col(text_col)) >= threshold)
