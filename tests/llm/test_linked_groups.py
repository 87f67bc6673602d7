"""Both similarity operators against brute force. All texts are made up for the tests."""

import itertools
import random
import re

import pytest

from pnlspark.llm import jaccard_join, linked_groups, minhash_dedup

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingle_set(text: str | None, words: int) -> set:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[k : k + words]) for k in range(len(found) - words + 1)}


def brute_force(rows: list[tuple], words: int, percent: int) -> dict:
    """{id: (n_shingles, component)} from all pairs."""
    sets = {i: shingle_set(text, words) for i, text, *_ in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def variants(seed: int, count: int) -> list[tuple]:
    """One text of 60 words with one word changed in every copy, and texts of their own."""
    rng = random.Random(seed)
    base = [f"w{k}" for k in range(60)]
    rows = []
    for k in range(count):
        words = list(base)
        words[rng.randrange(60)] = f"other{rng.randrange(40)}"
        rows.append((7 * k + 3, " ".join(words)))
        rows.append((7 * k + 5, " ".join(rng.choices(base, k=rng.randint(0, 70)))))
    return rows + [(1, None), (2, ""), (4, " \n"), (6, "One two"), (8, "one TWO"), (9, "x " * 5000), (11, "x " * 4000)]


@pytest.mark.parametrize("operator", [jaccard_join.similar_components, minhash_dedup.near_duplicates])
@pytest.mark.parametrize(("words", "percent"), [(5, 80), (4, 85), (5, 85)])
def test_groups_equal_brute_force(spark, operator, words, percent):
    rows = variants(words * percent, 150)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.id: (r.n_shingles, r.component) for r in operator(docs, words, percent).collect()}
    assert got == brute_force(rows, words, percent)


@pytest.mark.parametrize("operator", [jaccard_join.similar_components, minhash_dedup.near_duplicates])
def test_groups_of_an_empty_table_and_of_clashing_columns(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert operator(empty).collect() == []
    rows = [(1, "a b c d e f", 1, "k"), (2, "A b c d e f", 1, "k"), (None, None, 2, None), (3, "q", None, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, key string")
    assert {(r.id, r.component) for r in operator(docs).collect()} == {(1, 1), (2, 1), (None, None), (3, 3)}


def test_more_entries_are_kept_for_a_lower_similarity():
    assert [minhash_dedup.entries_needed(p) for p in (100, 85, 80)] == [1, 13, 18]


def test_texts_of_a_large_group_meet_few_others(spark):
    rng = random.Random(5)
    held = [(key, text, 50) for text in range(300) for key in range(100) if rng.random() < 0.8]
    rows = spark.createDataFrame(held, "key long, id long, n long").selectExpr("*", "id as component")
    for turn in range(3):
        assert linked_groups._met(linked_groups._open_keys(rows, turn), 80).count() < 20 * 300


def test_common_shingles_are_those_of_four_texts(spark):
    texts = ["a b c"] * 5 + ["d e f"] * 4 + ["g h i"] * 3 + [None, ""]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    found = jaccard_join.common_shingles(docs, 3)
    assert found.tolist() == [int(next(jaccard_join.shingle_lists([t], 3))[0]) for t in (b"d e f", b"a b c")]


def test_keys_of_the_same_texts_become_one(spark):
    held = [(key, text, 50, key + text) for text in (1, 2) for key in range(100)]
    held += [(key, text, 50, key) for text in (1, 2, 3) for key in range(200, 210)]
    rows = linked_groups.merged_keys(spark.createDataFrame(held, "key long, id long, n long, at long"))
    assert sorted((r.id, r.n, r["at"]) for r in rows.collect()) == [(1, 50, 1), (1, 50, 200), (2, 50, 2), (2, 50, 200), (3, 50, 200)]
    assert rows.select("key").distinct().count() == 2
