"""Periodic runs on made-up word sequences, against a search that tries every period at every place."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagedoor.llm.repeated_runs import collapse_runs, find_runs, summarize_runs

SCHEMA = "doc_id long, text string, runs string"


def every_run(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = period
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            stretch = words[first - period:i]
            if len(stretch) >= max(24, 3 * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((first - period, len(stretch), period))
            i += first == i
    return sorted(found, key=lambda run: (run[0], run[2]))


PIECES = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=30), st.integers(1, 120))


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=4))
def test_all_runs_are_found(pieces):
    words = [word for piece, length in pieces for word in (piece * length)[:length]]
    assert find_runs(np.array(words, np.int64)) == every_run(words)


def test_long_texts_of_one_word_are_one_run():
    assert find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_shorter_runs_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(30, np.int64), least_words=10)


def test_texts_keep_the_first_period_of_each_run(spark):
    draw = random.Random(2)
    loop = [f"w{i}" for i in range(7)]
    texts = ["a b " + " ".join(loop * 5) + " \t end", None, "", " \n ", "é é " * 30, "x y z", "one " * 23,
             " ".join(str(draw.random()) for _ in range(500)), " ".join(loop * 4 + ["cut"] + loop * 4)]
    rows = [(i, text, "mine") for i, text in enumerate(texts)] + [(0, texts[0], None), (None, texts[1], None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    found = {row.doc_id: row for row in collapse_runs(docs).collect()}
    assert found[0].collapsed == "a b " + " ".join(loop) + " end"
    assert [tuple(run) for run in found[0].runs] == [(2, 35, 7)]
    assert [tuple(run) for run in found[4].runs] == [(0, 30, 1)]
    assert [(found[i].n_words, found[i].collapsed, found[i].runs) for i in (None, 1, 2, 3)] == [(0, "", [])] * 4
    assert [tuple(run) for run in found[8].runs] == [(0, 28, 7), (29, 28, 7)]
    told = {row.doc_id: row for row in summarize_runs(docs).collect()}
    assert tuple(told[8])[1:6] == (2, 0, 28, 7, 4000)
    assert told[8].runs_sha256 == hashlib.sha256(b"0,28,7\n29,28,7\n").hexdigest()
    assert tuple(told[1])[1:] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert summarize_runs(docs).count() == len(rows)
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
