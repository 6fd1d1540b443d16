"""Toxicity of documents by multiple-instance learning over their sentences.

Labels are known for documents only. A sentence's probability is a logistic
function of the telling words and word beginnings it holds, and a document is toxic if any of its
sentences is: the sentence probabilities combine by noisy-or. Fitting that
combination to the document labels teaches the sentence scores, which then
locate the offending sentences.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import labelled_sample, slices, texts_of

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")

# Beginnings of these lengths stand for a word's other forms.
STEMS = (4, 5, 6)

SCORED_SCHEMA = "doc_id long, score double, sentences array<struct<start:long, end:long, score:double>>"


def signs_of(word: str) -> list[str]:
    """The word, and its longer forms' common beginnings marked with a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of the signs of each distinct word in it."""

    bias: float
    weights: dict[str, float]

    def judge(self, text: str, known: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
        """The noisy-or of all sentences, and start, end and score of those that hold a telling word.

        Sentences score alike if they hold none. ``known`` keeps words' weights.
        """
        plain, told, clean = 0, [], 0.0
        for match in SENTENCE.finditer(text):
            total = 0.0
            for word in dict.fromkeys(WORD.findall(match[0].lower())):
                weight = known.get(word)
                if weight is None:
                    weight = known[word] = sum(self.weights.get(sign, 0.0) for sign in signs_of(word))
                total += weight
            if total:
                unlikely = _softplus(self.bias + total)
                clean += unlikely
                told.append((match.start(), match.end(), -math.expm1(-unlikely)))
            else:
                plain += 1
        return -math.expm1(-clean - plain * _softplus(self.bias)), told


def _softplus(z: float) -> float:
    """log(1 + exp(z)): minus the log-probability that a sentence of log-odds ``z`` is clean."""
    return z + math.log1p(math.exp(-z)) if z > 0 else math.log1p(math.exp(z))


def _sign_counts(rows: DataFrame) -> DataFrame:
    """For each sign the toxic and the other documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in slices(batches):
            for text, toxic in zip(texts_of(batch), batch.column("toxic").to_pylist(), strict=True):
                words = set(WORD.findall(text.lower()))
                seen[bool(toxic)].update({sign for word in words for sign in signs_of(word)})
            if len(seen[0]) + len(seen[1]) > 500_000:
                yield from flush(seen)
        yield from flush(seen)

    def flush(seen: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for toxic, words in enumerate(seen):
            n = pa.array(list(words.values()), pa.int64())
            zero = pa.array(np.zeros(len(words), np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.string()), n if toxic else zero, zero if toxic else n],
                names=["sign", "toxic", "other"])
            words.clear()

    counts = rows.mapInArrow(count, "sign string, toxic long, other long")
    return counts.groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _telling_signs(rows: DataFrame, max_signs: int, min_docs: int) -> list[str]:
    """Signs most in favour of a toxic label: largest log-likelihood ratio, at least ``min_docs`` toxic documents."""
    totals = rows.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic, n = totals["toxic"] or 0, totals["n"]
    if not 0 < toxic < n:
        return []
    held = F.col("toxic") + F.col("other")
    expected = held * F.lit(toxic / n)
    gain = F.col("toxic") * F.log(F.col("toxic") / expected) \
        + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (held - expected))).otherwise(0.0)
    # Twice the odds of all labels, which a sign can reach however many labels are toxic.
    favoured = F.col("toxic") * F.lit(n - toxic) > 2 * F.col("other") * F.lit(toxic)
    top = (_sign_counts(rows).filter((F.col("toxic") >= min_docs) & favoured)
           .select("sign", gain.alias("gain")).filter("gain > 8").orderBy(F.desc("gain"), "sign").limit(max_signs))
    return [row["sign"] for row in top.collect()]


def _bags(rows: DataFrame, signs: list[str]) -> list:
    """Per training document: its label, its sentence count, and the telling signs of each sentence that has any."""
    index = {sign: i for i, sign in enumerate(signs)}

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sentences = [[[index[x] for w in dict.fromkeys(WORD.findall(s.lower())) for x in signs_of(w) if x in index]
                          for s in SENTENCE.findall(text)] for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([len(x) for x in sentences], pa.int32()),
                 pa.array([[s for s in x if s] for x in sentences], pa.list_(pa.list_(pa.int32())))],
                names=["toxic", "n", "held"])

    return rows.mapInArrow(reduce, "toxic int, n int, held array<array<int>>").collect()


def fit_noisy_or(bags: list[tuple[int, int, list[list[int]]]], n_signs: int, steps: int = 400,
                 rate: float = 0.1, decay: float = 1e-5) -> tuple[float, np.ndarray]:
    """Bias and sign weights that maximise the likelihood of document labels under noisy-or.

    With sentence log-odds z, a document is clean with log-probability
    ``-sum(log(1 + exp(z)))`` over its sentences. Sentences without telling
    signs share the log-odds ``bias``.
    """
    labels = np.array([b[0] for b in bags], float)
    plain = np.array([b[1] - len(b[2]) for b in bags], float)
    owner = np.repeat(np.arange(len(bags)), [len(b[2]) for b in bags])
    held = [s for b in bags for s in b[2]]
    of = np.repeat(np.arange(len(held)), [len(s) for s in held])
    word = np.array([w for s in held for w in s], np.int64)
    x = np.concatenate([[-6.0], np.ones(n_signs)])
    m, v = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        z = x[0] + np.bincount(of, x[1:][word], len(held))
        clean = plain * np.logaddexp(0, x[0]) + np.bincount(owner, np.logaddexp(0, z), len(bags))
        toxic = np.maximum(-np.expm1(-clean), 1e-9)
        # Derivative of the negative log-likelihood by ``clean``.
        d = np.where(labels > 0, -np.exp(-clean) / toxic, 1.0) / len(bags)
        by_sentence = d[owner] / (1 + np.exp(-z))
        bias = by_sentence.sum() + (d * plain).sum() / (1 + np.exp(-x[0]))
        grad = np.concatenate([[bias], np.bincount(word, by_sentence[of], n_signs) + decay * x[1:]])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-9)
        x[0] = min(x[0], -3.0)
        x[1:] = np.maximum(x[1:], 0.0)
    return float(x[0]), x[1:]


def fit_sentence_model(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, max_signs: int = 2_000,
                       min_docs: int = 3) -> SentenceModel:
    """Learn sentence scores from the ``toxic`` labels of documents.

    ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``) are
    joined on ``doc_id``; rows without a label or text teach nothing. The fit
    uses at most ``max_docs`` distinct texts and ``max_signs`` signs, which
    bounds what the driver holds. Without labels of both kinds the model has no
    signs and scores everything close to 0.
    """
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    rows = labelled_sample(docs, marks, max_docs).withColumnRenamed("label", "toxic")
    signs = _telling_signs(rows, max_signs, min_docs)
    if not signs:
        return SentenceModel(-12.0, {})
    bias, weights = fit_noisy_or(_bags(rows, signs), len(signs))
    return SentenceModel(bias, {w: float(x) for w, x in zip(signs, weights, strict=True) if x > 0.05})


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Noisy-or score of every whole text, with its offending sentences.

    Returns ``doc_id``, ``score`` from 0 to 1, and ``sentences``: code-point
    start, end and score of each sentence that alone scores 0.5 or more. A null
    or empty text has no sentence and scores 0. Repeated rows are scored
    alike, an empty table gives no rows, and other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in slices(batches):
            if len(known) > 500_000:
                known.clear()
            scores, located = [], []
            for text in texts_of(batch):
                total, told = model.judge(text, known)
                scores.append(total)
                located.append([{"start": a, "end": b, "score": p} for a, b, p in told if p >= 0.5])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(located, kind)],
                names=["doc_id", "score", "sentences"])

    return docs.select("doc_id", "text").mapInArrow(score, SCORED_SCHEMA)


def drop_toxic(docs: DataFrame, model: SentenceModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``limit``, with all their columns; rows without text stay."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in slices(batches):
            if len(known) > 500_000:
                known.clear()
            clean = [model.judge(text or "", known)[0] < limit for text in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
