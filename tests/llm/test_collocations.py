"""Collocations against plain counts. The texts are made up for the tests."""

import collections
import random
import re

import pytest

from pnlspark.llm import collocations


def brute_force(rows: list[tuple], least: int, most: int) -> list[tuple]:
    seen = collections.defaultdict(collections.Counter)
    n = collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        n[lang] += 0
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(len(words)):
                for size in range(1, min(4, len(words) - k) + 1):
                    seen[lang][tuple(words[k : k + size])] += 1
    out = []
    for lang, counts in seen.items():
        found = []
        kept = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        for phrase, a in kept.items():
            cuts = [(2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            inside = any(
                len(q) > len(phrase) and 100 * b >= 80 * a and phrase in [q[i : i + len(phrase)] for i in range(len(q))]
                for q, b in kept.items()
            )
            if not inside:
                found.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["New", "new", "York", "city", "hall", "é", "日本", "a\x01b", "x", "of", "the", "\x0e"]
    glue = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ", "! "]
    rows = []
    for k in range(300):
        text = "".join(rng.choice(words) + rng.choice(glue) for _ in range(rng.randint(0, 60)))
        rows.append((text + "New York city hall" * (k % 3), [None, "en", "de"][k % 7 % 3]))
    return rows + [(None, "en"), ("", "fr"), ("only once", "it"), ("of " * 3000, "en"), (" . ", None)]


@pytest.mark.parametrize(("least", "most", "group_bytes"), [(30, 2000, 4 << 20), (5, 40, 2000)])
def test_collocations_equal_plain_counts(spark, rows, least, most, group_bytes):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(6)
    got = collocations.collocations(docs, least=least, most=most, group_bytes=group_bytes).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, least, most))


def test_words_that_are_language_names_stay_in_their_language(spark):
    rows = [("de la, de las. " * 40, "es"), ("es la, es las. " * 70, "de"), ("en la! " * 50, "en"), ("de la! " * 60, "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == sorted(brute_force(rows, 30, 2000))


def test_no_documents_give_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
