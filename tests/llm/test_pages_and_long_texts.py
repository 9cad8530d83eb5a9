"""Articles on ordinary page layouts, and packing of texts that a fast tokenizer refuses."""

from __future__ import annotations

import time

import numpy as np
import pytest

from tillroll.llm import packing, queries
from tillroll.llm.article_text import article_text, trained_tagger
from tillroll.llm.html_blocks import DEEPEST, leaf_blocks


def _said(word, n=25):
    return " ".join([word] * n) + "."


LAYOUTS = {
    "a plain div among paragraphs": (
        f"<article class='post'><h1>head here</h1><p>{_said('one')}</p><div>{_said('two')}</div><p>{_said('three')}</p>"
        f"<p>{_said('four')}</p></article>", ["head", "one", "two", "three", "four"]),
    "plain div elements": (f"<body><div><div>{_said('one')}</div><div>{_said('two')}</div></div></body>", ["one", "two"]),
    "bare paragraphs": (f"<body><h1>head</h1><p>{_said('one')}</p><p>{_said('two')}</p></body>", ["head", "one", "two"]),
    "no class names": (
        f"<nav><ul><li><a href=x>home</a></li><li><a href=x>news</a></li></ul></nav><div><h1>head</h1><p>{_said('one')}</p>"
        f"<div>{_said('two')}</div></div><footer>© site 2020</footer>", ["head", "one", "two"]),
    "an svg that closes itself": (
        f"<article><p>{_said('one')}</p><svg/><p>{_said('two')}</p><svg width='1'><text>no</text></svg>"
        f"<p>{_said('three')}</p></article>", ["one", "two", "three"]),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_the_whole_article_is_kept(layout):
    html, want = LAYOUTS[layout]
    assert [line.split()[0] for line in article_text(html, trained_tagger()).split("\n")] == want


def test_unclosed_elements_take_time_in_proportion():
    blocks = leaf_blocks("<div class='a'><p>x" * 20_000)
    assert len(blocks) == 20_000 and len(blocks[-1].tags) == DEEPEST
    start = time.process_time()
    leaf_blocks("<div><p>x" * 20_000)
    assert time.process_time() - start < 20


def test_very_long_white_space_is_packed(spark):
    texts = [(1, " " * 1_000_000 + "end"), (2, "short"), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    path = queries.tokenizer_file()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path).orderBy("doc_id", "start").collect()
    for doc_id, text in texts:
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in got if r.doc_id == doc_id]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
