"""The text operators against brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from pnlspark.llm import (
    bpe,
    compression_quality,
    exact_dedup,
    host_quality,
    html_text,
    jaccard_join,
    licenses,
    packing,
    repeated_spans,
    warc,
)

WORD = re.compile("[^\x20\x09-\x0d]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def made_up_texts(seed: int = 5, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(n)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    for k in range(0, n, 6):
        words = texts[k].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(f"{texts[k + 1]} {passage}\n{texts[k + 2]}")
    return texts + ["", " \n ", "One", "one", "é ü " * 40, "ha " * 300, texts[0], texts[0], "x" * 3000]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = made_up_texts()
    return [(3 * k + 1, text, "en", f"src{k % 3}") for k, text in enumerate(texts)] + [(100_000, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)


def test_exact_duplicates(docs, rows):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = exact_dedup.exact_duplicates(docs).collect()
    assert {r.id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))


def test_repeated_rows_leave_one(spark):
    copies = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (None, "b", 1), (None, "b", 1), (2, "c", 0)], "doc_id long, text string, kept long")
    left = exact_dedup.drop_exact_duplicates(copies)
    assert sorted(r.text for r in left.collect()) == ["a", "b", "c"]


def test_word_encoder_equals_tokenizer(docs, rows):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    coder = bpe.WordEncoder(open(path, encoding="utf-8").read())
    rng = random.Random(1)
    odd = ["".join(rng.choices(["a", "th", "in", "!", "é", "'s", "A", " ", "ß", "İ", "Σ", "7", "\n", "\xa0", "日"], k=30)) for _ in range(500)]
    for text in [*odd, "<|endoftext|> a", "aaaa" * 20, *(r[1] or "" for r in rows)]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == ids
        assert coder.decode(coder.encode(text)).decode() == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(docs, path).count() == len(rows)


def brute_components(rows, words: int, percent: int) -> dict:
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if j < i and common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_components(docs, rows, words, percent):
    got = jaccard_join.similar_components(docs, words, percent).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == brute_components(rows, words, percent)


def test_similar_documents_leave_one_of_each_group(docs, rows):
    want = {component if n else i for i, (n, component) in brute_components(rows, 5, 80).items()}
    left = jaccard_join.drop_similar(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == want


def test_archives_round_trip(spark):
    pages = [(1, "u", "x" * 2000), (2, "u v", "x" * 2000), (3, None, "y"), (4, "u", "y"), (5, "u", None), (6, "ü", "é" * 900)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.record_id: r for r in warc.archive_round_trip(frame).collect()}
    for i, _, html in pages:
        record, payload = got[f"urn:page:{i}"], (html or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        assert record.record_type == ("revisit" if i == 1 else "response")
        assert record.refers_to == ("urn:page:2" if i == 1 else None)
        assert record.payload == (None if i == 1 else payload)
    assert warc.archive_round_trip(frame.limit(0)).count() == 0


def test_broken_archives_are_refused():
    record = warc.format_record("urn:page:1", "u", b"payload")
    assert warc.parse_record(record)["payload"] == b"payload"
    for broken in (record[:-5], record.replace(b"payload", b"paylead"), b"HTTP" + record):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(broken)


def test_license_notices():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    text = "Some words.\nThis work is licensed under the GNU General Public License, version 3.\nof the and the"
    [(name, start, end, share)] = index.find(text)
    assert (name, share) == ("GPL-3.0", 1.0)
    assert text[start:end] == "This work is licensed under the GNU General Public License, version 3"
    assert [f[0] for f in index.find("x " * 50 + "Licensed under CC BY-NC 4.0. " + "y " * 50 + "Released under the MIT License.")] == ["CC-BY-NC-4.0", "MIT"]
    assert index.find("") == index.find("the license of the car is under the seat") == []


def test_adjacent_license_notices():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    gpl, apache, mit = (licenses.TEMPLATES[name][0] for name in ("GPL-3.0", "Apache-2.0", "MIT"))
    for notices, names in [
        ([gpl, mit], ["GPL-3.0", "MIT"]),
        ([apache, "Licensed under the MIT License."], ["Apache-2.0", "MIT"]),
        ([mit] * 3, ["MIT"] * 3),
        ([gpl, gpl, apache], ["GPL-3.0", "GPL-3.0", "Apache-2.0"]),
        ([gpl.replace("This work is", "It is"), mit], ["GPL-3.0", "MIT"]),
    ]:
        text = " ".join(notices)
        found = index.find(text)
        assert [f[0] for f in found] == names
        assert [text[f[1] : f[2]] for f in found][-1] == notices[-1].rstrip(".")


def test_whole_licenses_and_headers():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            assert [f[0] for f in index.find(f"Some words before. {text} And some after.")] == [name]


@pytest.mark.parametrize(
    "name,kind,version,work",
    [
        ("GPL-2.0", "", "2", "program"),
        ("GPL-3.0", "", "3", "program"),
        ("LGPL-2.1", "Lesser ", "2.1", "library"),
        ("LGPL-3.0", "Lesser ", "3", "program"),
        ("AGPL-3.0", "Affero ", "3", "program"),
    ],
)
def test_headers_that_share_their_sentences(name, kind, version, work):
    header = f"""
 * Example, Copyright (C) 2020 A. Author
 * This {work} is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {kind}General Public License as published by
 * the Free Software Foundation, either version {version} of the License, or
 * (at your option) any later version.
 *
 * This {work} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {kind}General Public License for more details.
 *
 * You should have received a copy of the GNU {kind}General Public License
 * along with this {work}.  If not, see <https://www.gnu.org/licenses/>.
"""
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    assert [f[0] for f in index.find(header)] == [name]
    assert index.find("either version 3 of the License, or (at your option) any later version.") == []


def brute_spans(rows, span: int) -> dict:
    first: dict[bytes, int] = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        for k in range(len(data) - span + 1):
            first[data[k : k + span]] = min(i, first.get(data[k : k + span], i))
    out = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - span + 1):
            if first[data[k : k + span]] < i:
                gone[k : k + span] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_spans(docs, rows):
    got = {r.id: tuple(r)[1:] for r in repeated_spans.span_digests(docs).collect()}
    assert got == brute_spans(rows, repeated_spans.SPAN_BYTES)
    left = repeated_spans.drop_repeated_spans(docs)
    assert left.columns == docs.columns
    assert left.filter("text is null").count() == 1


def test_quality_measures(docs, rows):
    got = {r.id: r for r in host_quality.measure_documents(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == want


def test_bad_host_takes_its_documents_along(spark):
    good, bad = " ".join(map(str, range(60))), "short"
    rows = [(k, bad if k < 90 else good, "bad") for k in range(100)] + [(100 + k, good, f"host{k % 9}") for k in range(200)]
    rows += [(900, good, None)]
    judged = host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.id for r in judged.filter("kept").collect()} == {r[0] for r in rows if r[2] != "bad"}


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a href=/>menu</a></nav><div class='post-{}'><h1>Head &amp; line</h1>"
        "<p>First <b>bold</b>\n text<br>goes on.<p>Second &lt;3<div class=comments><p>nice!</p></div></div>"
        "<aside>side</aside><script>if (a<b) x('</p>')</script><footer>foot</footer></body></html>"
    )
    rows = [(k, f"https://a.example/{k}", page.format(k)) for k in range(5)] + [(7, None, None), (8, "bad", ""), (9, "x://h/", "plain")]
    got = {r.id: r.text for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == got[4] == "Head & line\nFirst bold text goes on.\nSecond <3"
    assert (got[7], got[8], got[9]) == ("", "", "plain")


@pytest.mark.parametrize(
    "page",
    [
        "<body><form id=aspnetForm><div class=nav><a href=/>menu</a></div><div><h1>Head</h1><p>{}</p></div></form></body>",
        "<body><div class='has-sidebar'><article><h1>Head</h1><p>{}</p></article><div class=sidebar>side</div></div></body>",
        "<body><div class='header-fixed'><main><h1>Head</h1><p>{}</p></main></div><form>Your name</form></body>",
        "<body><div><h1>Head</h1><p>{}</p></div><div class=comments><article>" + "I like it. " * 50 + "</article></div></body>",
    ],
)
def test_main_text_within_forms_and_marked_elements(page):
    text = " ".join(["The river runs past old houses."] * 9)
    assert html_text.extract(page.format(text)) == f"Head\n{text}"
    assert html_text.vote(page.format(text))[1] > 0


def test_best_paths_of_a_host_without_collecting_all(spark, capsys):
    rows = [("https://a.example/", f"<body><div class={name}>{name * (k + 1)}</div></body>") for k, name in enumerate("abcdefgh")]
    paths = html_text.host_paths(spark.createDataFrame(rows, "url string, html string"))
    assert [p[-1] for p in paths.first().paths] == list("hgfed")
    paths.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out


def test_packing_places_every_token_once(docs, rows):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_document[p.id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert [k for start, length in sorted(by_document[i]) for k in range(start, start + length)] == list(range(n))
    used = []
    for places in by_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        used.append(ends)
    assert max(used) <= packing.SEQUENCE_TOKENS
    assert len(used) <= -(-sum(used) // packing.SEQUENCE_TOKENS) + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_quality_classifier_on_held_out_rows(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices("the river runs slowly past old houses and green fields".split(), k=80)) for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in text.split()) for text in good]
    rows = [(k, text, int(k < 150)) for k, text in enumerate(good + bad)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    learn = frame.filter("doc_id % 5 <> 0")
    model = compression_quality.fit(compression_quality.labelled_sample(learn, learn.select("doc_id", "quality")))
    scores = {r.id: r.score for r in compression_quality.score_documents(frame, model).collect()}
    held = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 5 == 0]
    assert np.mean(held) > 0.95
    kept = compression_quality.filter_documents(frame, model, 0.5)
    assert kept.columns == frame.columns and 0 < kept.count() < len(rows)
