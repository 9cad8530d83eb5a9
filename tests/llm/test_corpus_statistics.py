"""Quality rules, whitening and collocations on small invented rows, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import automata, collocations, quality_rules, whitening

WORD = "[^\x20\x09-\x0d]+"
DOCUMENT = "doc_id long, text string, lang string, source string, count int, `group` string, phrase string"


def _docs(spark, rows):
    """(doc_id, text, lang, source) as documents, with columns whose names operators use inside."""
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], DOCUMENT)


def _prose(rng, n, alphabet="abcdefghij"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n))


def _plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    covered = {j for i, run in enumerate(runs) if seen[run] > 1 for j in range(i, i + 5)}
    symbols = len(re.findall("[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    docs = [(i, _prose(rng, rng.randint(60, 200)), "en", f"s{i % 2}") for i in range(300)]
    # Made-up junk: words with signs between them, and repeated text.
    junk = [(1000 + i, _prose(rng, 80).replace(" ", "$$ ##"), "en", "s0") for i in range(30)]
    odd = [
        (2000, None, None, None), (2001, "", "en", None), (None, "a b", "en", "s0"), (2002, "x y z u v " * 20, "en", "s0"),
        (2003, "a b\tc\x1cd\n\n \nee\nee\r\nee", None, "s9"), (2003, "é " * 7 + "& <ü>", "de", "s0"),
    ]
    rows = docs + junk + odd
    got = quality_rules.judge_quality(_docs(spark, rows)).collect()
    assert len(got) == len(rows)
    want = Counter((r[0], *_plain_counts(r[1])) for r in rows)
    assert Counter(tuple(r)[:6] for r in got) == want
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in got if r.kept}
    assert {i for i, *_ in docs} <= kept
    assert not kept & {i for i, *_ in junk}


def test_quality_of_few_documents_is_judged_by_fixed_rules_alone(spark):
    got = quality_rules.judge_quality(_docs(spark, [(1, "$ # " * 3 + _prose(random.Random(2), 20), "en", "s0")])).first()
    assert got.kept and not got.base_failed
    assert quality_rules.judge_quality(_docs(spark, [])).count() == 0


def test_core_of_a_group_ignores_outliers(spark):
    """The estimate of centre stays with the three quarters that scatter least."""
    rng = np.random.default_rng(3)
    size = len(quality_rules.STATISTICS)
    near, far = rng.normal(0, 1, (400, size)), rng.normal(30, 1, (90, size))
    names = ", ".join(f"s{i} double" for i in range(size))
    rows = spark.createDataFrame([("g", *r) for r in np.concatenate([near, far]).tolist()], f"`group` string, {names}")
    centre = quality_rules.fit_groups(rows).first().centre
    assert np.abs(centre).max() < 0.5


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, b"") for i, v in rows], "vec_id long, embedding array<float>, n int, packed binary")


def test_whitening_matches_a_dense_solver(spark):
    rng = np.random.default_rng(4)
    mixed = rng.normal(0, 1, (500, 6)) @ np.diag([3, 2.5, 1, 0.5, 0.2, 0.1]) @ rng.normal(0, 1, (6, 6))
    rows = list(enumerate(mixed.astype(np.float32).tolist())) + [(900 + i, mixed[0].astype(np.float32).tolist()) for i in range(90)]
    odd = [(None, rows[1][1]), (1, None), (2, []), (3, [1.0, 2.0]), (4, [1.0] * 5 + [None]), (5, [float("nan")] * 6)]
    table = _vectors(spark, rows + odd)
    got = whitening.whiten(table, whitening.fit_whitening(table)).collect()
    grid = np.array([np.floor(256 * np.array(v, float)) for _, v in rows + odd[:1]]).astype(int)
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = abs((grid - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert len(got) == 4 * len(grid)
    deviations = ((n * grid - sums) ** 2).sum(1)
    key = lambda i: -1 if i is None else i
    places = {key(i): at for at, (i, _) in enumerate(rows + odd[:1])}
    for r in got:
        at = places[key(r.vec_id)]
        assert abs(abs(r.whitened) - want[at, r.component - 1]) < 1e-9
        assert (r.n, int(r.deviation)) == (n, deviations[at])
        assert abs(r.explained / (values[::-1][r.component - 1] / values.sum()) - 1) < 1e-9
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_whitening_without_scatter_has_no_components(spark, rows):
    table = _vectors(spark, rows)
    assert whitening.whiten(table, whitening.fit_whitening(table)).count() == 0


def test_whitening_of_huge_entries_is_exact(spark):
    table = _vectors(spark, [(1, [3e38, 1.0]), (2, [-3e38, 1.0]), (3, [1e12, 2.0])])
    got = whitening.whiten(table, whitening.fit_whitening(table)).where("component = 1").orderBy("vec_id").collect()
    grid = [[2**63 - 1, 256], [-(2**63), 256], [int(np.float32(1e12)) * 256, 512]]
    sums = [sum(c) for c in zip(*grid, strict=True)]
    exact = [sum((3 * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in grid]
    assert [r.deviation and int(r.deviation) for r in got] == [e if e < 10**38 else None for e in exact]


def test_eigenvectors_of_equal_eigenvalues_are_orthogonal():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(0, 1, (9, 9)))[0]
    matrix = turn @ np.diag([5.0, 5, 5, 2, 1, 1, 0, 0, 0]) @ turn.T
    values, vectors = whitening.leading_eigenvectors(matrix, 4)
    assert np.allclose(values, [5, 5, 5, 2])
    assert np.allclose(vectors @ vectors.T, np.eye(4))
    assert np.allclose(matrix @ vectors.T, vectors.T * values)


def test_automata_keep_add_and_look_up_counts():
    rng = random.Random(6)
    some = lambda: {b"\0".join(rng.choices([b"a", b"b", b"", b"c\x01"], k=rng.randint(1, 4))): rng.randint(1, 3) for _ in range(60)}
    one, two = some(), some()
    built = [automata.build(sorted(x.items())) for x in (one, two)]
    assert [dict(automata.items(b)) for b in built] == [one, two]
    both = Counter(one) + Counter(two)
    assert dict(automata.items(automata.union(built))) == both
    assert dict(automata.items(automata.union(built, 3))) == {p: n for p, n in both.items() if n >= 3}
    assert dict(automata.items(automata.compose(*built))) == {p: two[p] for p in one if p in two}
    shared = automata.build((bytes([97 + i]) + b"\0x\0y", 1) for i in range(20))
    assert len(shared) == 4


def _plain_collocations(rows, least, best):
    """All phrases by brute force: (lang, rank, phrase, a, l, r, n, score)."""
    found, total = defaultdict(Counter), Counter()
    small = {i: i + 32 for i in range(65, 91)}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(small)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in found.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= f[p[i:j]]}
        rows = []
        for p, a in common.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((score, a, " ".join(p), f[p[:k]], f[p[k:]]))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, i + 1, p, a, h, t, total[lang], s) for i, (s, a, p, h, t) in enumerate(rows[:best])]
    return sorted(out)


def test_collocations_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_BUFFER", 300)
    monkeypatch.setattr(collocations, "_HELD", 50)
    monkeypatch.setattr(collocations, "LEAST_COUNT", 5)
    rng = random.Random(7)
    vocabulary = ["New", "york", "é", "a\0b", "a", "\x01", "of", "the", "to be"]
    marks = [" ", " ", " ", "  ", "\t", ", ", "\n", " ;", "\x0b"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, "und", ""]), text(rng.randint(0, 60))) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("fr", "of the of the of the of the of the of the"), ("en", "a a a a a a a a")] * 2
    docs = _docs(spark, [(i, t, lang, "x") for i, (lang, t) in enumerate(rows)])
    got = sorted(tuple(r) for r in collocations.mine_collocations(docs, 40).collect())
    assert got == _plain_collocations(rows, 5, 40)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0
