"""Keys inside paths, full step groups, vectors that single precision can't hold, stored results, components and automata."""

from __future__ import annotations

import random
import re
import sys
import time
from collections import Counter

import numpy as np

from tillroll.llm import automata, components, packing, secrets, vectors
from tillroll.llm.components import checkpointed

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def test_keys_at_the_end_of_paths_are_found(spark):
    # Made-up keys and addresses for this test.
    rng = random.Random(21)
    keys = ["".join(rng.choices(SYMBOLS, k=40)) for _ in range(50)]
    start = "see https://files.example.com/public/shared_documents/annual-reports/downloads/"
    docs = [(i, f"{start}{k} for more") for i, k in enumerate(keys)] + [(99, f"{start}overview-of-the-year for more")]
    got = secrets.find_secrets(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {r.doc_id: [docs[r.doc_id][1][s.start : s.end] for s in r.spans] for r in got if r.doc_id < 50}
    assert sum(any(k in span for span in found[i]) for i, k in enumerate(keys)) >= 45
    assert next(r.spans for r in got if r.doc_id == 99) == []


def test_parts_of_a_run_are_tested_once():
    runs = [run for _, run, _ in secrets.tested_runs("first_folder_of_many/second_folder_of_many/abcdefghijklmnopqrstuvwxyz")]
    assert len(runs) == len(set(runs)) == 4


def test_all_but_the_last_step_groups_are_full():
    rng = random.Random(22)
    packer, pieces = packing.Packer(0), []
    for i in range(1600):
        pieces += packer.add(i, np.arange(rng.choice([40, 100, 200, 300, 700, 1500]), dtype="<u4"))
    pieces += packer.finish()
    tokens, contexts = Counter(), set()
    for piece in pieces:
        tokens[piece[8]] += piece[2]
        contexts.add(piece[7])
    assert set(packing.CONTEXTS) <= contexts
    # The rest that fills no window ends in sequences of falling powers of two.
    short = [n for n in tokens.values() if n != packing.STEP_TOKENS]
    assert sum(n >= min(packing.CONTEXTS) for n in short) <= 1


def test_vectors_travel_without_loss():
    rng = np.random.default_rng(23)
    exact, fine = rng.standard_normal(16).astype(np.float32).astype(float), rng.standard_normal(16)
    packed = [vectors._packed(exact), vectors._packed(fine), vectors._packed(exact * 1e300)]
    assert [len(p) for p in packed] == [64, 128, 128]
    assert (vectors._unpacked(packed, 16) == np.stack([exact, fine, exact * 1e300])).all()


def test_stored_results_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return set(re.findall(r"shuffle_\d+", disk.getAllFiles().mkString(" ")))

    before = shuffles()
    counts = checkpointed(spark.range(1000).selectExpr("id % 7 as key").groupBy("key").count())
    end = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert shuffles() <= before
    assert counts.count() == 7


def test_components_need_few_tasks_however_the_links_are_dealt(spark, monkeypatch):
    tasks = []

    def counted(df, real=components.checkpointed):
        out = real(df)
        tasks.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(components, "checkpointed", counted)
    links = spark.range(1, 40).selectExpr("id a", "id - 1 b").union(spark.range(50, 52).selectExpr("id a", "id b"))
    found = components.connected_components(links.repartition(60)).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(40)} | {(50, 50), (51, 51)} and len(found) == 42
    assert max(tasks) <= 8


def test_phrases_that_differ_in_their_last_word_are_stored_without_calls():
    entries = [(b"en\0%03d\0%03d" % (i, k), 1 + k % 3) for i in range(20) for k in range(100)]
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event == "call" else None)
    try:
        built = automata.build(entries)
    finally:
        sys.setprofile(None)
    assert sorted(automata.items(built)) == entries
    assert len(calls) < 100
