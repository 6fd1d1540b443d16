"""Periodic runs of words in texts, found as squares that catchers over completed blocks report.

A run is a stretch of words that repeats with some period and that no word
beside it continues. The words of a text are appended one after another. Every
completed block whose length is a power of two gets a catcher, which watches
whether the newest words repeat the block. If they do, so many words later,
that distance may be a period: comparing suffixes at that distance shows how far
the repetition reaches. Two full periods in a row are a square, and squares of
one period that touch are one run.

A block only has to watch distances of two to four times its length, so each
word meets two catchers of every length. The comparisons of all words with
their catchers are made in one array operation per length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import slices

RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

# The shortest block with a catcher. It watches all periods under four times its length.
SHORTEST_BLOCK = 8
# No run is shorter than this: any shorter one could go without holding a whole block twice.
LEAST_WORDS = 3 * SHORTEST_BLOCK


def _agreeing(ids: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on agree, going right (``step`` 1) or left (-1)."""
    total, width = 0, 32
    most = len(ids) - max(a, b) if step > 0 else min(a, b) + 1
    while total < most:
        width = min(width, most - total)
        if step > 0:
            same = ids[a + total:a + total + width] == ids[b + total:b + total + width]
        else:
            same = ids[a - total - width + 1:a - total + 1][::-1] == ids[b - total - width + 1:b - total + 1][::-1]
        if not same.all():
            return total + int(same.argmin())
        total, width = total + width, 4 * width
    return total


def _caught(marks: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances and places at which words repeat a completed block, the shortest distances first.

    ``marks`` has a number for the ``block`` words from each place on.
    """
    places = np.arange(len(marks))
    nearest = 1 if block == SHORTEST_BLOCK else 2 * block - 1
    catchers = (places - nearest) // block * block
    distances, found = [], []
    for _ in range(4 if block == SHORTEST_BLOCK else 2):
        again = np.flatnonzero((marks == marks[np.maximum(catchers, 0)]) & (catchers >= 0))
        distances.append(again - catchers[again])
        found.append(again)
        catchers = catchers - block
    distance, place = np.concatenate(distances), np.concatenate(found)
    order = np.lexsort((place, distance))
    return distance[order], place[order]


def find_runs(ids: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least three periods and ``least_words`` words, in order.

    ``ids`` has one number per word, equal for equal words. ``least_words`` is at least ``LEAST_WORDS``.
    """
    if least_words < LEAST_WORDS:
        raise ValueError(f"runs of fewer than {LEAST_WORDS} words cannot be found")
    runs: list[tuple[int, int, int]] = []
    marks, width = ids.astype(np.uint64), 1
    block = SHORTEST_BLOCK
    while 3 * (1 if block == SHORTEST_BLOCK else 2 * block - 1) <= len(ids) >= least_words:
        while width < block:
            # Numbers of twice the width, from those of both halves.
            mixed = marks[:-width] * np.uint64(0x9E3779B97F4A7C15)
            marks = (mixed ^ (mixed >> np.uint64(29))) + marks[width:] * np.uint64(0xD6E8FEB86659FD93)
            width *= 2
        distance, place = _caught(marks, block)
        for start, length, period in runs:
            told = ((distance % period == 0) & (place - distance >= start) & (place + block <= start + length))
            distance, place = distance[~told], place[~told]
        while len(distance):
            period, at = int(distance[0]), int(place[0])
            before = _agreeing(ids, at - 1, at - period - 1, -1) if at > period else 0
            start = at - period - before
            end = at + _agreeing(ids, at, at - period, 1)
            is_run = end - start >= max(LEAST_WORDS, 3 * period)
            if is_run:
                runs.append((start, end - start, period))
            same_period = distance % period == 0 if is_run else distance == period
            told = same_period & (place - distance >= start) & (place + block <= end)
            told[0] = True
            distance, place = distance[~told], place[~told]
        block *= 2
    return sorted((run for run in runs if run[1] >= least_words), key=lambda run: (run[0], run[2]))


def _kept(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words stay when each run keeps only its first period."""
    kept = np.ones(n_words, bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return kept


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find the periodic runs of every whole text, and shorten each to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    whatever ASCII white space separates. Returns ``doc_id``, ``n_words``, ``runs``
    (``start``, ``length`` and smallest ``period`` in words, by start and period) and
    ``collapsed``, the words that no run holds after its first period, joined by
    one space. A null or empty text has no words and no runs. Repeated rows get
    equal answers, and an empty table gives no rows.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, found, texts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                ids = np.fromiter(map(hash, words), np.int64, len(words))
                runs = find_runs(ids, least_words)
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                texts.append(b" ".join(compress(words, _kept(len(words), runs)) if runs else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, _RUN_TYPE),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(collapse, RUN_SCHEMA)


def summarize_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document with its number of runs, the one repeated most often, and digests to compare results by.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    length / period, rounded down) are of the run with the most periods; of equal ones
    the first counts, then the one with the shorter period. They are null without a
    run. ``runs_sha256`` covers all runs, a line ``start,length,period`` each, and
    ``collapsed_sha256`` the collapsed text. Odd rows count as in ``collapse_runs``.
    """
    longer = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = collapse_runs(docs, least_words).select("*", F.reduce("runs", none, longer).alias("most"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
