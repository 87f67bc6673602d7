"""Byte-pair encoding with word ends by backtracking, and decoding by an offset table.

A word is encoded without replaying merges. An Aho-Corasick automaton of the vocabulary
gives the longest token at a position. The encoder takes it or, of its beginnings, the
longest token that may follow the token before, and steps back where none fits. Two
tokens may follow each other when merging their joined text would give just these two;
every token of the right encoding passes this test against its neighbour, and only the
right encoding passes it throughout, so the result equals that of the merges.

Texts are split into runs without ASCII white space, which never share a token, and each
worker keeps the ids of the runs it met, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_CACHED_RUNS = 400_000
WORD_END = "</w>"
END_SHIFT = 0x10000  # a word's last character is moved here, so it is one symbol of its own


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class RecentIds:
    """Ids of texts met lately. The older half goes when the newer half is full."""

    def __init__(self, size: int):
        self.half = size // 2
        self.recent: dict = {}
        self.older: dict = {}

    def get(self, text) -> bytes | None:
        ids = self.recent.get(text)
        if ids is None and (ids := self.older.get(text)) is not None:
            self.put(text, ids)
        return ids

    def put(self, text, ids: bytes) -> bytes:
        if len(text) <= 64:
            if len(self.recent) >= self.half:
                self.older = self.recent.copy()
                self.recent.clear()
            self.recent[text] = ids
        return ids


class WordEncoder:
    """Encodes and decodes like the tokenizer whose JSON file is ``spec``.

    The file must hold a BPE model with ``</w>`` word ends over byte-level characters,
    whose ids follow the order of its merges. Its own normaliser and word splitter run on
    every run of text met for the first time. Strings of special tokens become their ids,
    as in the tokenizer's default setting.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        parsed = json.loads(spec)
        vocab = parsed["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.specials = [t["content"] for t in parsed.get("added_tokens", [])]
        self.merged = {(vocab[a], vocab[b]): vocab[a + b] for a, b in merges}
        self.parts = {whole: pair for pair, whole in self.merged.items()}
        self.rank = {whole: n for n, whole in enumerate(self.merged.values())}
        if len(self.rank) != len(merges):
            raise ValueError("two merges give the same token")
        self.tokens = {self.symbols(t.removesuffix(WORD_END), t.endswith(WORD_END)): i for t, i in vocab.items()}
        self.longest = max(map(len, self.tokens))
        self.automaton = ahocorasick.Automaton()
        for symbols, i in self.tokens.items():
            self.automaton.add_word(symbols, i)
        self.automaton.make_automaton()
        # Lower-casing and the word pattern are all that printable ASCII text needs.
        steps = {x["type"]: x for x in parsed["pre_tokenizer"]["pretokenizers"]}
        lowers = [x["type"] for x in parsed["normalizer"]["normalizers"]] == ["NFC", "Replace", "Lowercase"]
        self.plain = regex.compile(steps["Split"]["pattern"]["Regex"]) if lowers and set(steps) == {"Split", "ByteLevel"} else None
        self.fits: dict[tuple[int, int], bool] = {}
        self.runs = RecentIds(MAX_CACHED_RUNS)
        self.words = RecentIds(MAX_CACHED_RUNS)

        names = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in parsed.get("added_tokens", [])}
        pieces = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    @staticmethod
    def symbols(word: str, ends: bool = True) -> str:
        return word[:-1] + chr(ord(word[-1]) + END_SHIFT) if word and ends else word

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens leaves exactly these two.

        It does unless some merge across the border comes before the merges that complete
        the tokens on its two sides. The parts at the border are opened from the last
        merge back, and each pair met there is looked up.
        """
        known = self.fits.get((left, right))
        if known is not None:
            return known
        a, b, limit, fit = left, right, len(self.rank), True
        while fit:
            across = self.merged.get((a, b))
            if across is not None and self.rank[across] < limit:
                fit = False
                break
            rank_a, rank_b = self.rank.get(a, -1), self.rank.get(b, -1)
            if rank_a < 0 and rank_b < 0:
                break
            # Of equal merges the leftmost comes first: the left side's, the border's, the right side's.
            if rank_a > rank_b:
                limit, a = rank_a, self.parts[a][1]
            else:
                limit, b = rank_b + 1, self.parts[b][0]
        if len(self.fits) >= 4 * MAX_CACHED_RUNS:
            self.fits.clear()
        self.fits[left, right] = fit
        return fit

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word given in byte-level characters."""
        text = self.symbols(word)
        ids: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()  # positions from which no encoding reaches the end
        at, length = 0, -1
        while at < len(text):
            if length < 0:
                length = self.automaton.longest_prefix(text[at : at + self.longest])
            while length:
                token = self.tokens.get(text[at : at + length])
                if token is not None and at + length not in dead and (not ids or self.may_follow(ids[-1], token)):
                    break
                length -= 1
            if length:
                ids.append(token)
                starts.append(at)
                at, length = at + length, -1
            elif ids:
                dead.add(at)
                ids.pop()
                length = at - starts[-1] - 1
                at = starts.pop()
            else:
                raise ValueError(f"no tokens for {word!r}")
        return ids

    def words_of(self, run: str) -> list[str]:
        """The words of a text without ASCII white space, in byte-level characters."""
        if self.plain and run.isascii() and run.isprintable():
            return self.plain.findall(run.lower())
        normal = self.tokenizer.normalizer.normalize_str(run)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def encode_run(self, run: bytes) -> bytes:
        """Ids of a text without ASCII white space, as little-endian 32-bit integers."""
        ids = self.runs.get(run)
        if ids is None:
            ids = b"".join([self.words.get(w) or self.words.put(w, packed(self.encode_word(w))) for w in self.words_of(run.decode())])
            self.runs.put(run, ids)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.specials):
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        recent = self.runs.recent
        return b"".join([recent.get(run) or self.encode_run(run) for run in text.encode().split()])

    def decode(self, ids: bytes) -> bytes:
        """The text of ``ids`` in UTF-8: the tokens' names with a space between them."""
        tokens = np.frombuffer(ids, "<u4")
        out = []
        for at in range(0, len(tokens), 1 << 16):
            some = tokens[at : at + (1 << 16)]
            begins = self.offsets[some]
            lengths = self.offsets[some + 1] - begins
            ends = np.cumsum(lengths)
            out.append(self.letters[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1])].tobytes())
        return b"".join(out)[:-1]


_encoders: dict[str, WordEncoder] = {}


def encoder(spec: str) -> WordEncoder:
    """The worker's encoder of ``spec``, built once and kept with the runs it met."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(spec)
    return _encoders[key]


def _apply(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, fields: str, row) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[id_col].dataType.simpleString()
    names = [x.split(" ")[0] for x in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [row(coder, text.as_py() or "") for text in part.column(1)]
                columns = [pa.array([r[k] for r in rows]) for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["id", *names])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {kind}, {fields}")


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids binary) of every row: token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Rows stay where they are; nothing is shuffled.
    """
    return _apply(docs, tokenizer_file, id_col, text_col, "ids binary", lambda coder, text: (coder.encode(text),))


def round_trip_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of every row encoded and decoded again."""

    def digests(coder: WordEncoder, text: str):
        ids = coder.encode(text)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _apply(docs, tokenizer_file, id_col, text_col, fields, digests)
