"""Drop documents of poor quality: by fixed rules first, then as outliers among their like.

Every document is described by a few statistics, such as its shares of capitals
and of repeated words. For each language and source, the minimum covariance
determinant estimate finds where most documents lie: of all halves (here three
quarters) of the documents, the one whose statistics scatter least. A document
that lies far from there, by Mahalanobis distance, is an outlier.

The estimate is reached by steps that each keep the nearest documents and
measure centre and scatter anew. A step is one grouped aggregation over all
documents: their moments are summed per group and band of distances, so a group
of any size comes down to a few hundred rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.llm.components import stored

#: Fixed rules: fewest words, and the largest share of repeated words in percent.
LEAST_WORDS, MOST_REPEATED = 10, 20

#: The statistics, each the logarithm of a smoothed share or ratio.
STATISTICS = ("symbols", "capitals", "marks", "repeated", "same_lines", "word_length")
#: Share of a group's documents whose scatter is minimised.
CORE = 0.75
#: Smaller groups are judged with those of their language, and these with all others.
LEAST_GROUP = 100
STEPS = 8
#: Scatter that every statistic is granted, as differences below it say nothing about quality.
FLOOR = 0.25
#: Outliers lie this many times as far out as usual. Clean texts have long tails, so the limit is a wide one.
LIMIT = 10.0

#: Bands of distances for each doubling of the squared distance.
_BANDS = 8
_P = len(STATISTICS)
_PAIRS = [(i, j) for i in range(_P) for j in range(i + 1)]
_SYMBOLS = list(b"#*$%&|<>")
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum() and c not in _SYMBOLS]
_BLANKS = [32, *range(9, 14)]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of five words that occurs at least twice in the text."""
    if len(words) < 6:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    run, kinds = word[:-4], len(numbers)
    for k in range(1, 5):
        if kinds * len(numbers) >= 1 << 62:  # number the runs anew before they pass 64 bits
            run = np.unique(run, return_inverse=True)[1]
            kinds = len(words)
        run, kinds = run * len(numbers) + word[k : len(word) - 4 + k], kinds * len(numbers)
    order = np.argsort(run, kind="stable")
    same = run[order][1:] == run[order][:-1]
    again = np.zeros(len(run), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return int(np.convolve(again, np.ones(5, int)).astype(bool).sum())


def measure(data: bytes) -> tuple[list[int], list[float]]:
    """The counts and statistics of one whole text, given as UTF-8."""
    found = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    # Continuation bytes of UTF-8 start no character.
    chars = int(found.sum() - found[128:192].sum() - found[_BLANKS].sum())
    symbols, same, repeated = int(found[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words)
    # Shares of short texts are drawn towards zero, and tiny shares count as alike.
    share = lambda n, of, short: math.log(n / (of + short) + 0.02)
    statistics = [
        share(symbols, chars, 100), share(int(found[65:91].sum()), chars, 100), share(int(found[_MARKS].sum()), chars, 100),
        share(repeated, 4 * len(words), 80), share(same, 4 * len(lines), 80), 4 * math.log((chars + 60) / (len(words) + 10)),
    ]
    return [len(words), chars, symbols, same, repeated], statistics


def _grouped(rows: DataFrame) -> DataFrame:
    """The group that each language and source is judged in; null where even the rest is too small."""
    sizes = rows.where("not base_failed").groupBy("lang", "source").count()
    name = lambda *columns: F.to_json(F.array(*columns))
    own = sizes.withColumn("large", F.col("count") >= LEAST_GROUP)
    rest = own.where("not large").groupBy("lang").agg(F.sum("count").alias("together"))
    rest = rest.withColumn("pooled", F.col("together") >= LEAST_GROUP)
    left = rest.where("not pooled").agg(F.coalesce(F.sum("together"), F.lit(0)) >= LEAST_GROUP).first()[0]
    both = own.alias("o").join(rest.alias("r"), F.col("o.lang").eqNullSafe(F.col("r.lang")), "left")
    group = F.when(F.col("large"), name("o.lang", "o.source")).when(F.col("pooled"), name("o.lang"))
    return both.select("o.lang", "o.source", group.otherwise(F.lit("[]" if left else None)).alias("group"))


def _whitened(model: str = "") -> list[Column]:
    """A document's statistics in the units of its group's scatter, from the group's centre."""
    centred = [F.col(f"s{i}") - F.col("centre")[i] for i in range(_P)]
    return [sum((F.col("whitener")[i * _P + j] * centred[j] for j in range(i + 1)), F.lit(0.0)) for i in range(_P)]


def _start(rows: DataFrame) -> DataFrame:
    """Two first guesses for each group, from medians and from means, with statistics taken as independent."""
    columns = [f"s{i}" for i in range(_P)]
    middle = lambda c: F.percentile_approx(c, 0.5, 1000)
    centres = stored(rows.groupBy("group").agg(F.array(*map(middle, columns)).alias("centre")))
    off = [F.abs(F.col(c) - F.col("centre")[i]) for i, c in enumerate(columns)]
    robust = rows.join(centres, "group").groupBy("group").agg(
        F.first("centre").alias("centre"), F.array(*(1.5 * middle(c) for c in off)).alias("spread")
    )
    plain = rows.groupBy("group").agg(
        F.array(*map(F.avg, columns)).alias("centre"), F.array(*map(F.stddev_pop, columns)).alias("spread")
    )
    cells = [F.lit(1.0) / F.greatest(F.col("spread")[i], F.lit(FLOOR)) if i == j else F.lit(0.0)
             for i in range(_P) for j in range(_P)]
    guesses = robust.withColumn("start", F.lit(0)).union(plain.withColumn("start", F.lit(1)))
    return guesses.select("group", "start", "centre", F.array(*cells).alias("whitener"))


def _concentrate(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Centre and scatter of the nearest documents of each group, from moments by band of distances."""
    for group, start, centre, whitener, bands in rows:
        bands = np.array(sorted([b["band"], *b["sums"]] for b in bands), float)
        reached = bands[:, 1].cumsum()
        total = bands[: np.searchsorted(reached, CORE * reached[-1]) + 1, 1:].sum(0)
        mean = total[1 : _P + 1] / total[0]
        scatter = np.zeros((_P, _P))
        for (i, j), m in zip(_PAIRS, total[_P + 1 :] / total[0], strict=True):
            scatter[i, j] = scatter[j, i] = m - mean[i] * mean[j]
        back = np.linalg.inv(np.array(whitener).reshape(_P, _P))
        scatter = back @ scatter @ back.T + FLOOR**2 * np.eye(_P)
        root = np.linalg.cholesky(scatter)
        # The middle band shows how far from the centre an ordinary document lies.
        usual = 2 ** ((bands[np.searchsorted(reached, reached[-1] / 2), 0] + 0.5) / _BANDS)
        volume = 2 * float(np.log(np.diag(root)).sum())
        centre = (np.array(centre) + back @ mean).tolist()
        yield group, start, centre, np.linalg.inv(root).ravel().tolist(), volume, float(usual)


def _step(rows: DataFrame, models: DataFrame) -> DataFrame:
    y = [F.col(f"y{i}") for i in range(_P)]
    near = rows.join(models, "group").select("group", "start", *(c.alias(f"y{i}") for i, c in enumerate(_whitened())))
    distance = sum((c * c for c in y), F.lit(1e-6))
    sums = [F.count("*").cast("double"), *map(F.sum, y), *(F.sum(y[i] * y[j]) for i, j in _PAIRS)]
    bands = near.groupBy("group", "start", F.floor(F.log2(distance) * _BANDS).alias("band")).agg(F.array(*sums).alias("sums"))
    whole = bands.groupBy("group", "start").agg(F.collect_list(F.struct("band", "sums")).alias("bands"))
    joined = whole.join(models, ["group", "start"]).select("group", "start", "centre", "whitener", "bands")
    schema = "group string, start int, centre array<double>, whitener array<double>, volume double, usual double"
    return stored(map_rows(joined, _concentrate, schema))


def fit_groups(rows: DataFrame) -> DataFrame:
    """Centre, scatter and usual distance of each group of ``rows`` (group, s0, s1, ...)."""
    models = _start(rows)
    for _ in range(STEPS):
        models = _step(rows, models.select("group", "start", "centre", "whitener"))
    best = models.groupBy("group").agg(F.min_by(F.struct("centre", "whitener", "usual"), F.struct("volume", "start")).alias("m"))
    return stored(best.select("group", "m.*"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): counts, ``base_failed`` and ``kept``.

    Words are runs of anything but ASCII white space. A null text has none, and so
    fails the fixed rules. Null languages and sources form groups of their own.
    Documents that fail the fixed rules don't take part in the estimates. Null and
    repeated doc_ids are judged row by row; other columns are ignored.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, lang, source, data in rows:
            counts, statistics = measure(data or b"")
            yield doc_id, lang, source, *counts, *statistics

    columns = docs.select(
        F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("lang", "source")),
        F.col("text").cast("string").cast("binary"),
    )
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    schema = f"doc_id long, lang string, source string, {counts}, " + ", ".join(f"s{i} double" for i in range(_P))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = stored(map_rows(columns, work, schema).withColumn("base_failed", failed))
    groups = stored(_grouped(measured)).alias("g")
    same = F.col("m.lang").eqNullSafe(F.col("g.lang")) & F.col("m.source").eqNullSafe(F.col("g.source"))
    grouped = measured.alias("m").join(groups, same, "left").select("m.*", "group")
    models = fit_groups(grouped.where("not base_failed and group is not null"))
    distance = sum((c * c for c in _whitened()), F.lit(0.0)) / F.col("usual")
    judged = grouped.join(models, "group", "left").withColumn("distance", F.sqrt(distance))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), "distance",
    )
