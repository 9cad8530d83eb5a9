"""Operators for training data on small invented rows, against brute force or exact round trips."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (
    article_text, chats, contamination, html_blocks, language, near_copies, packing, repeats, secrets, toxicity, vectors,
)
from tillroll.llm.components import connected_components
from tillroll.llm.html_examples import labelled_page
from tillroll.llm.text import shingles, words

ODD = [(None, "text without an id"), (900, None), (901, ""), (902, "?!"), (903, "x"), (904, "same"), (904, "same")]


def _docs(spark, rows):
    """Rows as documents, with columns whose names operators use inside."""
    full = [(i, t, "x", 1, [1]) for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, key string, n int, spans array<int>")


def _prose(rng, n, alphabet="abcdefghij"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n))


def _brute_repeats(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - repeats.LENGTH + 1):
            window = data[i : i + repeats.LENGTH]
            if window in seen:
                gone[i : i + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(window)
        out[doc_id] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return out


@pytest.mark.parametrize("group", [repeats.SORTED_GROUP, 2])
def test_repeats_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "SORTED_GROUP", group)
    rng = random.Random(1)
    passages = [_prose(rng, 60), _prose(rng, 30), "aé" * 150]
    docs = [(i, _prose(rng, rng.randint(0, 20)) + rng.choice(passages)[rng.randint(0, 50) :] + rng.choice(passages))
            for i in range(25)]
    odd = [r for r in ODD if r[0] != 904]
    got = repeats.remove_repeats(_docs(spark, docs + odd)).collect()
    want = _brute_repeats([d for d in docs + odd if d[0] is not None])
    assert {r.doc_id: bytes(r.kept) for r in got if r.doc_id is not None} == want
    assert len(got) == len(docs) + len(odd)


def test_deep_shallow_sort_orders_strings_and_their_common_prefixes():
    rng = random.Random(2)
    strings = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 40))) for _ in range(400)] + [b"a" * 60, b"a" * 50]
    group = np.sort(np.array([rng.randint(0, 5) for _ in strings]))
    order, prefix = repeats.deep_shallow_sort(strings, group)
    for a, b, shared in zip(order, order[1:], prefix[1:], strict=False):
        if group[a] == group[b]:
            assert shared == len(os.path.commonprefix([strings[a], strings[b]]))
        else:
            assert shared == -1


def test_secrets_by_shape_and_by_randomness(spark):
    # Made-up credentials for this test.
    rng = random.Random(3)
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=48)) for _ in range(40)]
    docs = [(i, f"{_prose(rng, 80)} {k} {_prose(rng, 5)}") for i, k in enumerate(keys)]
    docs += [(100, 'token = "abcdefghijkl" and Password:short'), (101, "AKIA" + "Q" * 14 + " 0123456789abcdef")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(_docs(spark, docs + ODD)).collect()}
    assert got[100] == [("assign", 0, 21)]
    assert got[101] == [("access", 0, 18), ("hex", 19, 35)]
    found = sum(any(k == "random" and docs[i][1][a:b] == keys[i] for k, a, b in got[i]) for i in range(40))
    assert found >= 36
    assert got[900] == got[901] == got[904] == []
    clean = secrets.redact_secrets(_docs(spark, docs[-2:] + ODD))
    assert clean.columns == ["doc_id", "text", "key", "n", "spans"]
    assert clean.where("doc_id = 101").first().text == "[secret] [secret]"


def test_secrets_in_key_lists_and_short_texts(spark):
    # Made-up keys for this test.
    rng = random.Random(15)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda n: "".join(rng.choices(symbols, k=n))
    lists = [(i, [key(n) for _ in range(50)]) for i, n in enumerate((20, 24, 32, 40))]
    short = [(10 + i, [key(20 + i % 21)]) for i in range(84)]
    names = "MAX_RETRIES_BEFORE_TIMEOUT AbstractConnectionFactoryBuilder read_only_replica_set_name docs/install/linux-notes"
    docs = [(i, "\n".join(keys)) for i, keys in lists] + [(i, f"my key is {k}, keep it") for i, (k,) in short]
    docs += [(200, names), *((300 + i, _prose(rng, 80)) for i in range(20))]
    got = {r.doc_id: r.spans for r in secrets.find_secrets(_docs(spark, docs)).collect()}
    text = dict(docs)
    for part in (*([x] for x in lists), short):
        keys = [(i, k) for i, ks in part for k in ks]
        found = {(i, text[i][s.start : s.end]) for i, _ in part for s in got[i] if s.kind == "random"}
        assert len(found & set(keys)) >= 0.9 * len(keys)
    assert got[200] == []
    alone = secrets.find_secrets(_docs(spark, docs[:1])).first().spans
    assert len(alone) >= 45


def test_chat_snapshots_collapse(spark):
    # Made-up chat turns for this test.
    say = lambda conv, *texts: [(conv, i, ("user", "bot")[i % 2], t) for i, t in enumerate(texts)]
    rows = say(1, "hi", "hello") + say(2, "hi", "hello", "bye") + say(3, "hi", "hello", "bye") + say(4, "hi", "no")
    rows += say(5, "hi") + [(None, 0, "user", "x"), (6, 0, None, None), (2, 2, "user", "bye")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chats.render_chats(turns).collect()}
    assert sorted(got) == [2, 4, 6]
    assert got[2] == (3, "<|user|>\nhi\n<|bot|>\nhello\n<|user|>\nbye\n")
    assert got[6] == (1, "<|unknown|>\n\n")
    assert chats.render_chats(turns.limit(0)).count() == 0


def test_near_copies_match_brute_force(spark):
    rng = random.Random(4)
    base = [_prose(rng, 200).split() for _ in range(4)]
    docs = []
    for i in range(90):
        text = list(base[i % 4])
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = "changed"
        docs.append((i, " ".join(text)))
    docs += [(200 + i, _prose(rng, 100)) for i in range(20)]
    got = {r.doc_id: r.class_id for r in near_copies.group_near_copies(_docs(spark, docs + ODD)).collect()}
    sets = {i: set(shingles(words(t)).tolist()) for i, t in docs}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                assert got[a] == got[b]
    assert all(got[i] == i for i in [*range(200, 220), 900, 901, 902, 903, 904])
    assert {got[i] for i in range(90)} == {0, 1, 2, 3}


@pytest.mark.parametrize("block", [1000, 10])
def test_large_groups_leave_no_similar_pair_unchecked(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng = random.Random(14)
    base = _prose(rng, 200).split()
    docs = []
    for i in range(80):
        text = list(base)
        for _ in range(rng.randint(0, 6)):
            text[rng.randrange(len(text))] = f"changed{i}"
        docs.append((i, " ".join(text)))
    labelled = {i: near_copies.label_occurrences(shingles(words(t))) for i, t in docs}
    sketches = {i: near_copies.order_sketches(h).tolist() for i, h in labelled.items()}
    classes = spark.createDataFrame(list(sketches.items()), "doc_id long, sketches array<long>")
    # Even documents are joined already, the others are all by themselves.
    reached = spark.createDataFrame([(i, 0) for i in range(0, 80, 2)], "node long, component long")
    facing = near_copies._facing_blocks(classes, reached, _docs(spark, docs).select("doc_id", "text"))
    found = near_copies._left_apart(facing, 0.8, False)
    found = {tuple(sorted(r)) for r in found.collect()}
    held: dict[tuple, list[int]] = {}
    for i, values in sketches.items():
        for key in enumerate(values):
            held.setdefault(key, []).append(i)
    wanted = set()
    for a in labelled:
        for b in range(a + 1, 80):
            x, y = set(labelled[a].tolist()), set(labelled[b].tolist())
            first = next((k for k in enumerate(sketches[a]) if sketches[b][k[0]] == k[1]), None)
            if first and len(held[first]) > near_copies.SMALL_GROUP and (a % 2 or b % 2) and len(x & y) >= 0.8 * len(x | y):
                wanted.add((a, b))
    assert len(wanted) > 100 and wanted <= found
    assert all(a % 2 or b % 2 for a, b in found)


def test_article_blocks_on_unseen_layouts():
    tagger = article_text.trained_tagger(200)
    wrong = total = 0
    for seed in range(10_000, 10_080):
        html, kept = labelled_page(seed)
        found = {line.split()[0].lower() for line in article_text.article_text(html, tagger).split("\n") if line}
        marks = {b.text.split()[0].lower() for b in article_text.leaf_blocks(html)}
        wrong += len((found ^ kept) & marks)
        total += len(marks)
    assert wrong < 0.03 * total
    page = '<body><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two.<p>Three.</article><footer>&copy; x</footer>'
    assert article_text.article_text(page, tagger) == "A & B\nOne two.\nThree."
    assert article_text.article_text(None, tagger) == article_text.article_text("<p>", tagger) == ""


def test_formulas_stay_in_the_text():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow>"
    formula += "<annotation encoding='tex'>x = {2}</annotation><annotation-xml><ci>x</ci></annotation-xml></semantics></math>"
    (block,) = html_blocks.leaf_blocks(f"<p>So {formula} holds.</p>")
    assert block.text == "So x=2 holds."


def test_language_model_tells_alphabets_apart(spark):
    rng = random.Random(5)
    alphabets = {"aa": "abcdefg", "bb": "nopqrst", "cc": "éèçàùîô"}
    rows = [(i, _prose(rng, 40, alphabets[k]), k) for i in range(240) for k in [list(alphabets)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id < 180"))
    got = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert sum(got[i].lang_pred == k for i, _, k in rows if i >= 180) >= 58
    odd = {r.doc_id: r for r in language.predict_languages(_docs(spark, ODD), model).collect()}
    assert [odd[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and odd[903].lang_pred in alphabets
    assert language.train_language_model(docs.limit(0)) is None


def test_language_stage_fills_missing_languages_row_by_row(spark):
    rng = random.Random(18)
    texts = {"aa": "abcdefghij", "bb": "klmnopqrst"}
    rows = [(i, _prose(rng, 40, texts[lang]), lang) for i in range(150) for lang in texts]
    rows += [(900 + i, _prose(rng, 40, texts[lang]), None) for i in range(10) for lang in texts]
    rows += [(900, "", None), (901, None, "aa"), (None, _prose(rng, 40, texts["bb"]), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.identify_language(spark, docs, "")
    assert got.columns == docs.columns
    want = [(i, t, lang or ("aa" if set(t) & set("abcdefghij") else "bb")) for i, t, lang in rows if t]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, bare, "").count() == len(rows)


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(6)
    docs = [(i, _prose(rng, rng.choice([0, 3, 60, 900])) + " <|endoftext|> ¿é\t 12's") for i in range(60)]
    docs += [r for r in ODD if r[0] not in (None, 904)]
    pieces = packing.pack_documents(_docs(spark, docs), path).collect()
    for doc_id, text in docs:
        mine = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.doc_id == doc_id)
        assert [x for _, ids in mine for x in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    rows: dict[int, list] = {}
    for p in pieces:
        rows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in rows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(7)
    rows, marks = [], []
    for i in range(400):
        text = _prose(rng, 30).split()
        if i % 4 == 0:
            text[rng.randrange(30)] = rng.choice(["zonk", "zonkest", "blarg"])  # made-up insults
        rows.append((i, " ".join(text)))
        marks.append((i, int(i % 4 == 0)))
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    docs = _docs(spark, rows + ODD)
    model = toxicity.train_toxicity_model(docs, labels.where("doc_id < 300"))
    got = [(r.doc_id, r.score) for r in toxicity.score_toxicity(docs, model).collect()]
    assert len(got) == len(rows) + len(ODD) and all(0 <= s <= 1 for _, s in got)
    held = [(s >= 0.5) == (i % 4 == 0) for i, s in got if i is not None and 300 <= i < 400]
    assert sum(held) >= 95
    assert toxicity.train_toxicity_model(docs, labels.limit(0)).trees == []


def test_toxicity_keeps_the_share_of_toxic_rows_beyond_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "ROWS_PER_CLASS", 200)
    rng = random.Random(17)
    # The texts tell nothing about the made-up labels, so every score should be near the share of 0.1.
    docs = _docs(spark, [(i, _prose(rng, 30)) for i in range(2500)])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2500)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels)).collect()]
    assert 0.05 <= np.mean(scores) <= 0.2
    assert np.mean(np.array(scores) >= 0.5) <= 0.02


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_PART", 20)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((30, 64))
    x = np.concatenate([centres + rng.standard_normal((30, 64)) * 0.15, centres[:1] + rng.standard_normal((60, 64)) * 0.12])
    x = np.concatenate([x, centres, centres[:5], 3 * centres[5:8]]).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(500, None, 0), (501, [0.0] * 64, 0), (502, [None] * 64, 0), (503, [float("nan")] * 64, 0), (504, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.find_near_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    links = near.sum(1) - 1
    mine = np.array([got[i].n_links for i in range(len(x))])
    assert (mine <= links).all() and mine.sum() >= 0.98 * links.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(500, 505))


def test_contamination_finds_planted_items(spark):
    rng = random.Random(9)
    items = [(i, _prose(rng, rng.randint(13, 50))) for i in range(30)]
    docs = [(i, _prose(rng, 100)) for i in range(40)]
    docs += [(100 + i, f"{_prose(rng, 50)}. {t.upper()}! {_prose(rng, 20)}") for i, t in items]
    docs += [(200, " ".join(items[0][1].split()[:6]) + " " + _prose(rng, 50))]
    bench = spark.createDataFrame([*items, (None, "x"), (99, None), (98, "")], "item_id long, text string")
    got = contamination.find_contamination(_docs(spark, docs + ODD), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(100 + i, i) for i, _ in items}
    assert contamination.find_contamination(_docs(spark, docs), bench.limit(0)).count() == 0


def test_contamination_finds_edited_items_that_stand_in_several_versions(spark):
    rng = random.Random(16)
    texts = [_prose(rng, rng.randint(40, 100)) for _ in range(40)]
    others = [_prose(rng, 100) for _ in range(40)]
    items = [(10 * i + k, t) for i, t in enumerate(texts) for k in range(5)]
    items += [(1000 + i, t) for i, t in enumerate(others)]
    docs = []
    for i, text in enumerate(texts):
        edited = text.split()
        for at in range(10, len(edited), 40):
            edited[at] = "edited"
        docs.append((i, f"{_prose(rng, 50)} {' '.join(edited)} {_prose(rng, 50)}"))
        # Cut short, with another item right behind it.
        docs.append((100 + i, " ".join(text.split()[: int(0.85 * len(text.split()))]) + " " + others[i]))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_contamination(_docs(spark, docs), bench).collect()}
    want = {(d + i, 10 * i + k) for i in range(40) for k in range(5) for d in (0, 100)}
    assert got == want | {(100 + i, 1000 + i) for i in range(40)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 60 + i) for i in range(9)] + [(99, 99), (1, 2), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 50 for i in [50, *range(60, 69)]} | {99: 99}


def test_every_text_operator_takes_an_empty_table(spark):
    empty = _docs(spark, ODD).where(F.lit(False))
    assert repeats.remove_repeats(empty).count() == near_copies.group_near_copies(empty).count() == 0
    assert secrets.find_secrets(empty).count() == 0
    assert re.match("doc_id", packing.PIECES)
