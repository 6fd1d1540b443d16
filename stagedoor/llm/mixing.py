"""Mixing documents to target weights of domains they belong to in part.

A classifier learned from labelled texts gives each document a probability for
every domain. Projected gradient steps then fit how often each document should
be used: least squares of the gaps between the expected tokens of each domain
and their targets, over rates that start at 1 and never fall under a bound. The
gradient of a document follows from its probabilities and one number a domain,
so a step needs one aggregation over the documents and no rates are stored.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import labelled_sample, written

BUCKETS = 4_096


def _numbers(values: np.ndarray) -> Column:
    """A constant array, folded once by the optimizer."""
    return F.split(F.lit(",".join(map(repr, map(float, values)))), ",").cast("array<double>")


def _word_buckets(text: Column) -> Column:
    """The bucket, from 1, of each lower-cased word."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda word: word != "")
    return F.transform(words, lambda word: (F.pmod(F.xxhash64(word), F.lit(BUCKETS)) + 1).cast("int"))


def _sum_of(weights: Column) -> Column:
    """The summed weights of a document's ``_buckets``."""
    return F.aggregate("_buckets", F.lit(0.0), lambda total, bucket: total + F.element_at(weights, bucket))


@dataclass(frozen=True)
class DomainModel:
    """Log-probability of each word bucket in each domain, and of the domains."""

    domains: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def read(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and ``p``, the probability of each domain, to the columns of ``docs``.

        The evidence of a text grows with the square root of its length, since
        its words do not speak independently; long mixed texts stay undecided.
        """
        read = docs.withColumn("_buckets", _word_buckets(F.col("text")))
        scale = F.sqrt(F.greatest(F.size("_buckets"), F.lit(1)))
        logs = F.array(*[_sum_of(_numbers(w)) / scale + F.lit(float(p))
                         for w, p in zip(self.weights, self.prior, strict=True)])
        read = read.withColumn("_logs", logs).withColumn("n_tokens", F.size("_buckets").cast("long"))
        read = read.withColumn("_odds", F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs"))))
        total = F.aggregate("_odds", F.lit(0.0), lambda s, x: s + x)
        return read.withColumn("_total", total).withColumn(
            "p", F.transform("_odds", lambda x: x / F.col("_total"))).drop("_buckets", "_logs", "_odds", "_total")


def fit_domains(docs: DataFrame, domains: DataFrame, max_texts: int = 20_000) -> DomainModel:
    """Learn from the texts of at most ``max_texts`` documents that ``domains`` labels.

    ``domains`` has ``doc_id`` and ``domain``. Rows with a null teach nothing.
    """
    chosen = labelled_sample(docs, domains.select("doc_id", F.col("domain").alias("label")), max_texts)
    counts = chosen.select(F.col("label").alias("domain"), F.explode(_word_buckets(F.col("text"))).alias("bucket")) \
        .groupBy("domain", "bucket").agg(F.count("*").alias("n")).collect()
    names = sorted({row["domain"] for row in counts})
    seen = np.ones((len(names), BUCKETS))
    for row in counts:
        seen[names.index(row["domain"]), row["bucket"] - 1] += row["n"]
    logs = np.log(seen / seen.sum(1, keepdims=True))
    prior = np.log(seen.sum(1) / seen.sum()) if names else np.empty(0)
    return DomainModel(names, prior, logs - logs.mean(0) if names else logs)


def _rate(steps: tuple[np.ndarray, ...], lowest: float) -> Column:
    """The rate of a document after ``steps``, each of which takes its domains' mean pull off and keeps the bound."""
    if not steps:
        return F.lit(1.0)
    pulled = lambda pull: F.aggregate(F.zip_with("p", pull, lambda p, y: p * y), F.lit(0.0), lambda s, x: s + x)
    return F.aggregate(F.array(*map(_numbers, steps)), F.lit(1.0),
                       lambda rate, pull: F.greatest(F.lit(float(lowest)), rate - pulled(pull)))


@dataclass(frozen=True)
class Mixture:
    """Rates that bring the expected domain totals to their wanted shares, and the totals they reach."""

    model: DomainModel
    steps: tuple[np.ndarray, ...]
    lowest: float
    totals: dict[str, float]

    def rate(self) -> Column:
        """The rate of a document from its probabilities ``p``."""
        return _rate(self.steps, self.lowest)


def fit_rates(members: DataFrame, model: DomainModel, weights: dict[str, float], lowest: float = 0.0,
              close: float = 1e-3, most_passes: int = 200) -> Mixture:
    """Find rates of ``lowest`` or more for documents with ``n_tokens`` and ``p``.

    ``weights`` are the wanted shares of the model's domains. With ``lowest`` 0
    the total stays that of the documents as they are. Above 0 it grows as far
    as needed, and the shares are those among the wanted domains, as no document
    can be left out. Passes end when every domain is within ``close`` of its
    target. Where no rates reach that, a warning tells the totals reached.
    """
    size = len(model.domains)
    column = lambda i: F.col("p")[i]
    of_tokens = lambda part: F.sum(F.col("n_tokens") * part)

    def measured(steps: tuple[np.ndarray, ...]) -> tuple[np.ndarray, float]:
        """Tokens of each domain after ``steps``, and the squared way that the last one moved the rates."""
        rated = members.select("n_tokens", "p", _rate(steps, lowest).alias("r"), _rate(steps[:-1], lowest).alias("was"))
        row = rated.agg(of_tokens(F.pow(F.col("r") - F.col("was"), F.lit(2))),
                        *[of_tokens(F.col("r") * column(i)) for i in range(size)]).first()
        found = np.array([x or 0.0 for x in row], float)
        return found[1:], found[0]

    share = np.array([weights.get(domain, 0.0) for domain in model.domains])
    totals = measured(())[0] if size else np.zeros(0)
    if not totals.sum() or not share.sum():
        return Mixture(model, (), lowest, dict(zip(model.domains, totals.tolist())))
    share /= share.sum()
    wanted = (share > 0).astype(float)
    # What must vanish: ``sums @ totals - target``.
    sums = np.diag(wanted) - np.outer(share, wanted) if lowest > 0 else np.eye(size)
    target = np.zeros(size) if lowest > 0 else share * totals.sum()
    # A domain that is not wanted still has a small target, by which its error is measured.
    error = lambda: np.abs((sums @ totals - target) / (np.maximum(share, 1e-3) * totals.sum())).max()
    # Gaps are weighed by how hard the documents make it to close them, so that no domain lags behind.
    shared = np.array(members.agg(*[of_tokens(column(i) * column(j)) for i in range(size) for j in range(size)]).first())
    ease = np.linalg.pinv(sums @ shared.astype(float).reshape(size, size) @ sums.T, rcond=1e-9, hermitian=True)
    steps, gap, pace = (), sums @ totals - target, 1.0
    losses = [gap @ ease @ gap]
    for _ in range(most_passes):
        if error() <= close:
            break
        tried = (*steps, pace * (sums.T @ ease @ gap))
        found, moved = measured(tried)
        if moved <= 1e-12 * totals.sum():
            break  # No rate can move any closer.
        change = sums @ found - target - gap
        loss = (gap + change) @ ease @ (gap + change)
        if loss > max(losses[-5:]) - 1e-4 * moved / pace:
            pace /= 4
            continue
        # The next step is as long as the slope along this one allows.
        pace = moved / max(change @ ease @ change, 1e-30)
        steps, totals, gap = tried, found, gap + change
        losses.append(loss)
    reached = dict(zip(model.domains, totals.tolist()))
    if error() > close:
        warnings.warn(f"No rates found that meet the wanted shares {weights}; tokens reached: {reached}", stacklevel=2)
    return Mixture(model, steps, lowest, reached)


def _chance() -> Column:
    """A number from 0 to 1 that a document always draws."""
    return F.pmod(F.xxhash64(F.lit("uses"), "doc_id", "text"), F.lit(1_000_000)) / 1_000_000


def _whole(rate: Column, chance: Column) -> Column:
    """Whole uses: the rate rounded up or down by chance, so that their mean is the rate."""
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mix_documents(docs: DataFrame, domains: DataFrame, weights: dict[str, float], lowest: float = 0.0) -> DataFrame:
    """The rate of every document, for domain shares of ``weights``.

    ``docs`` needs ``doc_id`` and ``text``, ``domains`` labels some documents with
    ``doc_id`` and ``domain``; other columns are ignored. Returns ``doc_id``, ``n_tokens`` (its
    words), ``domains`` (name to probability), ``rate`` and ``uses``, the whole
    number of times to use it. A null text has no tokens and the domains'
    overall shares. Repeated rows get equal rates, and an empty table gives no
    rows. Without labels every rate is 1.
    """
    model = fit_domains(docs, domains)
    members = written(model.read(docs.select("doc_id", "text", _chance().alias("chance"))).drop("text"), "members")
    rate = fit_rates(members, model, weights, lowest).rate()
    names = F.array(*[F.lit(domain) for domain in model.domains]).cast("array<string>")
    return members.select("doc_id", "n_tokens", F.map_from_arrays(names, "p").alias("domains"), rate.alias("rate"),
                          "chance").withColumn("uses", _whole(F.col("rate"), F.col("chance"))).drop("chance")


def repeat_documents(docs: DataFrame, domains: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them, each at least once, with the same columns.

    Rates follow from the text alone, so rows are repeated where they are read,
    without a join.
    """
    model = fit_domains(docs, domains)
    members = written(model.read(docs.select("text")).drop("text"), "members")
    rate = fit_rates(members, model, weights, lowest=1.0).rate()
    rated = model.read(docs.select(F.struct("*").alias("_row"), "doc_id", "text")).select(
        "_row", _whole(rate, _chance()).alias("_uses"))
    return rated.select("_row", F.explode(F.sequence(F.lit(1), F.col("_uses")))).select("_row.*")
