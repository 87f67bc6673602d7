"""Texts and pages that libraries or patterns stumble over, made up for the tests."""

import os

import pytest
from tokenizers import Tokenizer

from pnlspark.llm import html_text, packing

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not TOKENIZERS, reason="needs the tokenizer files")
def test_a_million_spaces_in_a_row():
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    text = "a" + " " * 1_000_000 + "b"
    want = Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
    assert packing.encoder(spec).encode(text) == packing.packed(want)


def test_texts_beside_odd_attributes_and_class_names(spark):
    pages = {
        "<article><p data-t=it's>text. A dog's day.</p></article>": "text. A dog's day.",
        '<article><p>One.</p><p class="share-price">Up by two.</p></article>': "One.\nUp by two.",
        '<article><p>One.</p><div class="share-buttons">Tell a friend</div><p title="a > b">Two.</p></article>': "One.\nTwo.",
        "<article><p title=\"it's > that\" lang = 'en'>Kept.</p></article>": "Kept.",
    }
    rows = [(k, f"https://site{k}.example/a", f"<html><body>{page}</body></html>") for k, page in enumerate(pages)]
    found = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r.text for r in found.orderBy("id").collect()] == list(pages.values())
