"""Language-model scores by context-tree weighting.

Every byte is eight binary decisions. Each is predicted from the bytes before
it by Krichevsky-Trofimov estimates of all context lengths at once, mixed by
how well each length explained the training text. The score of a text is its
log10 probability, which is its code length with the sign turned.

Every context of the corpus is a node of the tree. Sequences are dealt to
partitions by the ``SHARED`` bytes nearest to the predicted one, so all nodes of
longer contexts lie in one partition, which weights them in one pass. Only the
totals of shorter contexts, whose number the byte alphabet bounds, are added up
over partitions. A second pass mixes the estimates of all lengths for the
sequences that texts hold. Texts are scored in chunks, each of which is sent the
predictions of its distinct sequences. Words are scored beside it by add-one
unigram counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import slices, written

DEPTH = 5
# Nearest bytes that all sequences of a partition have in common with others of their tree branch.
SHARED = 2
# Sequences a partition of the tree is meant to hold.
PARTITION_SEQUENCES = 2_000_000
# Distinct sequences or words a task holds before it passes its counts on.
HELD = 2_000_000
# Bytes of text that share one list of predictions.
CHUNK_BYTES = 32_000_000
END_WORD = b"\n"

COUNTS_SCHEMA = "kind tinyint, key long, n long"
_SEQUENCE, _WORD = 0, 1


def _streams(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Lower-cased texts; all of them as one byte array; and where each text's own bytes begin.

    Before each text stand ``DEPTH`` zero bytes as its first context, after it one as its end.
    """
    texts = [(text or b"").lower() for text in batch.column("text").cast(pa.binary()).to_pylist()]
    before = bytes(DEPTH)
    joined = np.frombuffer(b"".join([part for text in texts for part in (before, text, b"\0")]), np.uint8)
    starts = np.cumsum([0] + [len(text) + DEPTH + 1 for text in texts])[:-1] + DEPTH
    return texts, joined, starts


def _sequences(stream: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ``DEPTH`` before it, nearest lowest, as one number; and the text it is in."""
    keys = np.zeros(len(stream) - DEPTH, np.int64)
    for back in range(DEPTH + 1):
        keys |= stream[DEPTH - back:len(stream) - back].astype(np.int64) << (8 * back)
    own = np.ones(len(stream), bool)
    own[(starts[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    sizes = np.diff(np.append(starts, len(stream) + DEPTH)) - DEPTH
    return keys[own[DEPTH:]], np.repeat(np.arange(len(starts)), sizes)


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each sequence of ``DEPTH + 1`` bytes and of each word, over all whole texts."""

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys, pa.int64()), pa.array(counts, pa.int64())],
            names=["kind", "key", "n"])

    def word_rows(words: Counter) -> pa.RecordBatch:
        keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
        return rows(_WORD, keys, np.fromiter(words.values(), np.int64, len(words)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in slices(batches):
            texts, stream, starts = _streams(batch)
            for text in texts:
                words.update(text.split())
            words[END_WORD] += len(texts)
            held.append(np.unique(_sequences(stream, starts)[0], return_counts=True))
            if sum(len(k) for k, _ in held) > HELD:
                held = [_merged(held)]
                if len(held[0][0]) > HELD // 2:
                    yield rows(_SEQUENCE, *held.pop())
            if len(words) > HELD // 2:
                yield word_rows(words)
                words.clear()
        if held:
            yield rows(_SEQUENCE, *_merged(held))
        if words:
            yield word_rows(words)

    return docs.select("text").mapInArrow(count, COUNTS_SCHEMA).groupBy("kind", "key").agg(F.sum("n").alias("n"))


_SMALL = np.arange(4096)
_LOG_GAMMA = {shift: np.array([math.lgamma(x + shift) for x in _SMALL]) for shift in (0.5, 1.0)}


def _log_gamma(n: np.ndarray, shift: float) -> np.ndarray:
    """Natural logarithm of the gamma function at ``n + shift``, from a table for small whole ``n``."""
    found = _LOG_GAMMA[shift][np.minimum(n, len(_SMALL) - 1).astype(np.int64)]
    large = n >= len(_SMALL)
    if large.any():
        x = n[large] + shift
        found[large] = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
    return found


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimate gives to so many zeros and ones in turn."""
    return _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - math.log(math.pi) - _log_gamma(zeros + ones, 1.0)


def _belief(evidence: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log evidence of a subtree, and the belief in its node's own estimate: half in that, half in its children's."""
    whole = np.logaddexp(evidence, below) - math.log(2)
    return whole, np.exp(evidence - math.log(2) - whole)


def _mixed(state: list[np.ndarray], zeros: np.ndarray, ones: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
    """What the estimates so far give a one, the belief left, and the last estimate, one context length further on."""
    so_far, left, shorter = state
    seen = zeros + ones
    estimate = np.where(seen > 0, (ones + 0.5) / (seen + 1), shorter)
    return [so_far + left * own * estimate, left * (1 - own), estimate]


class _Branches:
    """The tree nodes under contexts of ``SHARED`` bytes, for sequences that hold all there are of these contexts.

    ``entries[d]`` lists the distinct sequences of the nearest ``DEPTH - d`` context bytes,
    nearest first, and the predicted one. A node is a context and the bits decided
    so far, so its entries lie in a row.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        context = (keys >> 8).astype(np.uint64).byteswap() >> np.uint64(64 - 8 * DEPTH)
        nearest_first = (context.astype(np.int64) << 8) | (keys & 255)
        found, self.of_key = np.unique(nearest_first, return_inverse=True)
        self.entries, self.ups = [found], []
        self.counts = [np.bincount(self.of_key, counts, len(found))]
        for _ in range(DEPTH - SHARED):
            shorter, up = np.unique((self.entries[-1] >> 16 << 8) | (self.entries[-1] & 255), return_inverse=True)
            self.entries.append(shorter)
            self.ups.append(up)
            self.counts.append(np.bincount(up, self.counts[-1], len(shorter)))

    def levels(self, bit: int) -> list[dict[str, np.ndarray]]:
        """Nodes of the ``bit``-th decision of a byte, the longest contexts first."""
        levels = []
        for depth, (entries, counts) in enumerate(zip(self.entries, self.counts, strict=True)):
            nodes = (entries >> 8 << 8) | ((entries & 255 | 256) >> (8 - bit))
            starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
            of_entry = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(nodes))))
            ones = np.bincount(of_entry, counts * (entries >> (7 - bit) & 1), len(starts))
            zeros = np.bincount(of_entry, counts, len(starts)) - ones
            level = {"node": nodes[starts], "of_entry": of_entry, "zeros": zeros, "ones": ones}
            evidence = _evidence(zeros, ones)
            if depth:
                longer = levels[-1]
                longer["up"] = of_entry[self.ups[depth - 1][longer["start"]]]
                level["whole"], level["own"] = _belief(evidence, np.bincount(longer["up"], longer["whole"], len(starts)))
            else:
                level["whole"], level["own"] = evidence, np.ones(len(starts))
            levels.append(level | {"start": starts})
        return levels


def _up(node: np.ndarray) -> np.ndarray:
    """The node of the context one byte shorter."""
    return (node >> 16 << 8) | (node & 255)


def _whole_partition(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(held) if held else None


def _short_contexts(sequences: DataFrame) -> list[np.ndarray]:
    """The mixture after contexts of ``SHARED - 1`` bytes, for each such node; their totals alone reach the driver."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if table := _whole_partition(batches):
            tree = _Branches(table["key"].to_numpy(), table["n"].to_numpy())
            for bit in range(8):
                level = tree.levels(bit)[-1]
                nodes, of = np.unique(_up(level["node"]), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), *[pa.array(np.bincount(of, level[name], len(nodes))) for name in ("zeros", "ones", "whole")]],
                    names=["node", "zeros", "ones", "whole"])

    found = sequences.mapInArrow(add_up, "node long, zeros double, ones double, whole double").groupBy("node").agg(
        *[F.sum(name).alias(name) for name in ("zeros", "ones", "whole")]).toPandas()
    # All nodes there can be of each length, from the longest of these contexts to none.
    level = [np.bincount(found["node"].to_numpy(np.int64), found[name].to_numpy(float), 256 ** SHARED)
             for name in ("zeros", "ones", "whole")]
    levels = []
    for _ in range(SHARED):
        whole, own = _belief(_evidence(level[0], level[1]), level[2])
        levels.append((level[0], level[1], own))
        up = _up(np.arange(len(whole)))
        level = [np.bincount(up, values, len(whole) // 256) for values in (level[0], level[1], whole)]
    state = [np.zeros(256), np.ones(256), np.full(256, 0.5)]
    for zeros, ones, own in reversed(levels):
        state = _mixed([values[_up(np.arange(len(own)))] if len(own) > 256 else values for values in state], zeros, ones, own)
    return state


def sequence_scores(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with ``log10p``, the log10 probability of the last byte of its ``key`` after the others.

    ``counts`` are those of ``corpus_counts``. All contexts it holds are used. A
    decision that a context never saw is left to the shorter ones. ``wanted`` may
    have a ``chunk`` besides its ``key``.
    """
    spark = counts.sparkSession
    chunk = F.col("chunk") if "chunk" in wanted.columns else F.lit(0).cast("long")
    known = counts.filter(F.col("kind") == _SEQUENCE).select("key", "n")
    branch = F.shiftright("key", 8).bitwiseAND(F.lit(256 ** SHARED - 1))
    parts = max(1, -(-known.count() // PARTITION_SEQUENCES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    shorter = spark.sparkContext.broadcast(_short_contexts(known.repartition(parts, branch)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if table := _whole_partition(batches):
            keys, asked = table["key"].to_numpy(), table["chunk"].is_valid().to_numpy()
            tree = _Branches(keys, table["n"].to_numpy())
            logs = np.zeros(len(tree.entries[0]))
            for bit in range(8):
                levels = tree.levels(bit)
                above = _up(levels[-1]["node"])
                state = [values[above] for values in shorter.value]
                for level in reversed(levels):
                    if "up" in level:
                        state = [values[level["up"]] for values in state]
                    state = _mixed(state, level["zeros"], level["ones"], level["own"])
                one = state[0][levels[0]["of_entry"]]
                logs += np.log10(np.where(tree.entries[0] >> (7 - bit) & 1, one, 1 - one))
            found = pa.table({"chunk": table["chunk"].filter(pa.array(asked)), "key": keys[asked],
                              "log10p": logs[tree.of_key[asked]].astype(np.float32)})
            yield from found.to_batches(max_chunksize=100_000)

    rows = known.select(F.lit(None).cast("long").alias("chunk"), "key", "n").unionAll(
        wanted.select(chunk, "key", F.lit(0).cast("long")))
    return rows.repartition(parts, branch).mapInArrow(predict, "chunk long, key long, log10p float").select(
        *wanted.columns, "log10p")


def _tree_scores(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """``row`` and ``score`` of texts in chunks, whose ``sequences`` together list what each chunk holds."""

    def look_up(chunk: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known.column("key").to_numpy())
        keys, logs = known.column("key").to_numpy()[order], known.column("log10p").to_numpy()[order]
        scores = []
        for batch in slices(chunk.to_batches()):
            _, stream, starts = _streams(batch)
            found, text = _sequences(stream, starts)
            # In order, so that neighbours are looked up together.
            order = np.argsort(found)
            scores.append(np.bincount(text[order], logs[np.searchsorted(keys, found[order])], len(starts)))
        return pa.table({"row": chunk.column("row"), "score": np.concatenate(scores)})

    known = sequence_scores(counts, texts.select("chunk", F.explode("sequences").alias("key")))
    return texts.filter("row IS NOT NULL").select("chunk", "row", "text").groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        look_up, "row long, score double")


def score_texts(docs: DataFrame, counts: DataFrame, common_words: int = 2_000_000) -> DataFrame:
    """Score every whole text by the context tree and by add-one unigrams of the counted words.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (the
    unigram log10 probability) and ``score`` (the tree's). A null text counts as
    empty, which is its end alone. Repeated rows are each scored, an empty table
    gives no rows, and an empty corpus predicts every bit at one half.

    Words that make up at least ``1 / common_words`` of the corpus, which are at
    most so many, are looked up in the task; the counts of all others are joined.
    """
    spark = docs.sparkSession
    words = counts.filter(F.col("kind") == _WORD).select("key", "n")
    corpus = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    tokens, unit = corpus["tokens"], math.log10(corpus["tokens"] + corpus["distinct"] + 1)
    top = words.filter(F.col("n") * common_words >= tokens).toPandas()
    shared = spark.sparkContext.broadcast((top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen = shared.value
        logs = dict(zip(keys.tolist(), np.log10(seen + 1.0).tolist(), strict=True))
        known: dict[bytes, float | None] = {}
        row = chunk = TaskContext.get().partitionId() << 40
        size, held = 0, []
        for batch in slices(batches):
            if len(known) > 500_000:
                known.clear()
            texts, stream, starts = _streams(batch)
            n_tokens, n_common, sums, others = [], [], [], []
            for text in texts:
                found = text.split()
                found.append(END_WORD)
                for word in set(found).difference(known):
                    known[word] = logs.get(_signed(xxhash.xxh64_intdigest(word)))
                values = [value for word in found if (value := known[word]) is not None]
                n_tokens.append(len(found))
                n_common.append(len(values))
                sums.append(sum(values))
                others.append([] if len(values) == len(found) else [
                    _signed(xxhash.xxh64_intdigest(word)) for word in found if known[word] is None])
            if size > CHUNK_BYTES:
                yield sequences_of(chunk, held)
                chunk, size, held = row, 0, []
            size += len(stream)
            held.append(np.unique(_sequences(stream, starts)[0]))
            if sum(map(len, held)) > 2 * HELD:
                held = [np.unique(np.concatenate(held))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(texts))), pa.array(np.full(len(texts), chunk)),
                 batch.column("doc_id"), batch.column("text"), pa.array(n_tokens, pa.int64()),
                 pa.array(n_common, pa.int64()), pa.array(sums, pa.float64()), pa.array(others, pa.list_(pa.int64())),
                 pa.nulls(len(texts), pa.list_(pa.int64()))], names=columns)
            row += len(texts)
        if held:
            yield sequences_of(chunk, held)

    columns = ["row", "chunk", "doc_id", "text", "n_tokens", "n_common", "common", "others", "sequences"]

    def sequences_of(chunk: int, held: list[np.ndarray]) -> pa.RecordBatch:
        """A row of its own with the distinct sequences of a chunk."""
        found = np.unique(np.concatenate(held))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.array([chunk]), *[pa.nulls(1, kind) for kind in kinds],
             pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found))], names=columns)

    scored = written(docs.select("doc_id", "text").mapInArrow(
        score, "row long, chunk long, doc_id long, text string, n_tokens long, n_common long, common double, "
               "others array<long>, sequences array<long>"), "scored", compression="zstd")
    rare = (scored.select("row", F.explode("others").alias("key")).join(words, "key")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare")))
    return scored.filter("row IS NOT NULL").drop("others", "sequences", "text", "chunk").join(_tree_scores(scored, counts), "row").join(
        rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("rare", F.lit(0.0)) - F.col("n_tokens") * F.lit(unit)).alias("base_score"),
        "score")


def _signed(key: int) -> int:
    return key - (1 << 64) if key >> 63 else key
