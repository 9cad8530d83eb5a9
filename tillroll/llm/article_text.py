"""Main text of web pages, by a conditional random field over the page's blocks.

Every leaf block is either part of the article or not. A linear-chain
conditional random field scores blocks by the elements around them, by their
class names and by their text, and neighbours by whether the label changes. It
is trained on labelled pages of many layouts (``html_examples``), and the best
labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.html_blocks import BLOCK_TAGS, Block, leaf_blocks
from tillroll.llm.html_examples import labelled_page

TRAINING_PAGES = 1000

#: Class and id words that say what a part of a page is.
PART_NAMES = (
    "menu nav navigation navbar breadcrumb breadcrumbs header masthead footer copyright legal sidebar side "
    "widget related recommended popular trending cookie notice banner consent alert popup modal ad ads advert "
    "advertisement sponsor sponsored promo promotion newsletter subscribe subscription signup login search form contact "
    "comments comment replies reply discussion responses thread disqus share sharing social buttons tools tags meta "
    "topbar topnav toolbar tabs branding logo bottom colophon more rail gdpr overlay "
    "article content post entry story body text main page"
).split()
_HOLDERS = ("nav", "header", "footer", "aside", "form", "article", "main", "dialog", "section", "ul", "ol", "table")
_INDEX = {
    name: i
    for i, name in enumerate(
        ["always", *(f"in {t}" for t in _HOLDERS), *(f"is {t}" for t in sorted(BLOCK_TAGS)),
         *(f"name {n}" for n in PART_NAMES), *(f"words {k}" for k in range(8)), *(f"links {k}" for k in range(4)),
         "sentence", "nested article", "no holder", "bar", "header in article"]
    )
}


def block_features(block: Block) -> list[int]:
    """Numbers of the features that the block has."""
    tags, size = block.tags, len(block.text)
    found = ["always", f"words {min(7, (block.text.count(' ') + 1).bit_length())}"]
    found += [f"in {t}" for t in _HOLDERS if t in tags]
    found += [f"is {tags[-1]}"] if tags else []
    found += [f"name {n}" for n in block.names if f"name {n}" in _INDEX]
    found.append(f"links {min(3, -(-3 * block.linked // size))}")
    if block.text[-1] in ".!?…:;\"'»”)":
        found.append("sentence")
    if tags.count("article") > 1:
        found.append("nested article")
    if not block.names and not set(tags) & set(_HOLDERS):
        found.append("no holder")
    if "|" in block.text or "©" in block.text:
        found.append("bar")
    if "header" in tags and "article" in tags[: tags.index("header")]:
        found.append("header in article")
    return [_INDEX[f] for f in found]


@dataclass
class BlockTagger:
    """A two-label linear-chain conditional random field: block weights and label changes."""

    weight: np.ndarray  # score of being article text, by feature
    change: np.ndarray  # [label before, label]

    def decode(self, blocks: list[list[int]]) -> list[bool]:
        """The most likely labels, by the Viterbi algorithm."""
        (stay0, to1), (to0, stay1) = self.change.tolist()
        off, on, back, weight = 0.0, 0.0, [], self.weight.tolist()
        for found in blocks:
            from_off = (off >= on + to0 - stay0, off + to1 > on + stay1)
            off, on = max(off + stay0, on + to0), max(off + to1, on + stay1) + sum(weight[f] for f in found)
            back.append(from_off)
        label, labels = on > off, []
        for to_off, to_on in reversed(back):
            labels.append(label)
            label = not (to_on if label else to_off)
        return labels[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def fit(pages: list[tuple[list[list[int]], list[bool]]], steps: int = 200) -> BlockTagger:
    """Maximise the labelled pages' likelihood, with gradients from the forward-backward algorithm."""
    longest = max(len(labels) for _, labels in pages)
    x = np.zeros((longest, len(pages), len(_INDEX)), np.float32)
    y = np.zeros((longest, len(pages)), int)
    real = np.zeros((longest, len(pages)), np.float64)
    for p, (blocks, labels) in enumerate(pages):
        for t, found in enumerate(blocks):
            x[t, p, found] = 1
        y[: len(labels), p] = labels
        real[: len(labels), p] = 1
    flat, pair = x.reshape(-1, len(_INDEX)), real[1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1], y[1:]), pair)
    params, m, v = np.zeros(len(_INDEX) + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        weight, change = params[:-4], params[-4:].reshape(2, 2)
        score = np.stack([np.zeros_like(real), (flat @ weight.astype(np.float32)).reshape(real.shape) * real], -1)
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, longest):
            moved = _log_sum(ahead[t - 1][:, :, None] + change, 1) + score[t]
            ahead[t] = np.where(real[t][:, None] > 0, moved, ahead[t - 1])
        for t in reversed(range(longest - 1)):
            moved = _log_sum(change + (score[t + 1] + behind[t + 1])[:, None, :], 2)
            behind[t] = np.where(real[t + 1][:, None] > 0, moved, 0)
        total = _log_sum(ahead[-1], 1)
        on = np.exp(ahead[..., 1] + behind[..., 1] - total) * real
        both = ahead[:-1, :, :, None] + change + (score[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        expected = (np.exp(np.minimum(both, 0)) * pair[..., None, None]).sum((0, 1))
        missed = (y * real - on).astype(np.float32).ravel()
        gradient = np.concatenate([missed @ flat, (seen - expected).ravel()])
        gradient = gradient / len(pages) - 1e-3 * params
        m, v = m + 0.1 * (gradient - m), v + 0.01 * (gradient**2 - v)
        params += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return BlockTagger(params[:-4], params[-4:].reshape(2, 2))


@cache
def trained_tagger(pages: int = TRAINING_PAGES) -> BlockTagger:
    """A tagger fitted to labelled example pages."""
    examples = []
    for seed in range(pages):
        html, kept = labelled_page(seed)
        blocks = leaf_blocks(html)
        examples.append(([block_features(b) for b in blocks], [b.text.split()[0].lower() in kept for b in blocks]))
    return fit(examples)


def article_text(html: str | None, tagger: BlockTagger) -> str:
    """The page's article: its blocks in page order, one on a line."""
    blocks = leaf_blocks(html)
    labels = tagger.decode([block_features(b) for b in blocks])
    return "\n".join(b.text for b, keep in zip(blocks, labels, strict=True) if keep)


def extract_articles(pages: DataFrame, tagger: BlockTagger | None = None) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url and text.

    The whole page is read. A null, empty or textless page gives an empty text.
    Null and repeated page_ids are handled row by row; other columns are ignored.
    """
    tagger = tagger or trained_tagger()

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            yield page_id, url, article_text(html, tagger)

    columns = pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("string"))
    return map_rows(columns, work, "page_id long, url string, text string")
