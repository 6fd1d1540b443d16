"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its runs of five words. Starting from each run's seed,
a set repeatedly follows those of its members that a hash of the path so far
selects, in number ``1 / similarity`` on average. Two sets take a step together
for each selected member they share, so similar sets keep meeting down the path
while others part. Only documents that end a path together are compared, and
the runs are repeated until a pair at the least similarity meets with the
target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import numbered, slices, written
from stagedoor.llm.graph import connected_components

WIDTH = 5
SKETCH = 128
# Sets of up to so many runs are compared by their runs at a path's end: a sketch of them would lose similar pairs.
SMALL = 100
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX2
    x = (x ^ (x >> np.uint64(27))) * _MIX
    return x ^ (x >> np.uint64(31))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]]


def word_runs(text: str, known: dict[str, int] | None = None) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased text's runs of five words; a shorter text is one run."""
    known = {} if known is None else known
    words = text.lower().split()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh64_intdigest(word)
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    runs = np.zeros(max(1, len(h) - WIDTH + 1), np.uint64)
    for i in range(min(WIDTH, len(h))):
        runs = _mixed(runs + h[i:i + len(runs)])
    return _distinct(runs)


def runs_needed(similarity: float, depth: int, recall: float) -> int:
    """Runs after which sets of the least similarity share an end of path with probability ``recall``."""
    # A pair's common paths branch with mean 1; this is the chance that one of them is alive after ``depth`` steps.
    alive = 1.0
    for _ in range(depth):
        alive = 1 - math.exp(-alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def path_ends(members: np.ndarray, similarity: float, depth: int, runs: int) -> np.ndarray:
    """Ends of all paths that a set follows in ``runs`` runs."""
    bar = np.uint64(min(2 ** 64 - 1, int(2 ** 64 / (similarity * len(members)))))
    paths = _mixed(np.arange(1, runs + 1, dtype=np.uint64) * _MIX)
    for _ in range(depth):
        parts = [paths[:0]]
        # Paths are taken in blocks, whose table of hashes fits the processor's cache.
        block = max(1, 65_536 // len(members))
        for at in range(0, len(paths), block):
            # Members are well-spread hashes already, so an odd factor of each path's own selects among them.
            steps = (paths[at:at + block, None] | np.uint64(1)) * members
            parts.append(steps[steps <= bar])
        paths = _mixed(np.concatenate(parts) + np.uint64(1))
    return _distinct(paths)


def sketch(members: np.ndarray) -> bytes:
    """One byte of the smallest member in each of ``SKETCH`` hashed classes; empty classes borrow the next one's."""
    spread = np.sort(_mixed(members ^ _MIX))
    place = (spread >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    held = place[first]
    nearest = np.searchsorted(held, np.arange(SKETCH)) % len(held)
    away = (held[nearest] - np.arange(SKETCH)) % SKETCH
    return ((spread[first][nearest] + (away.astype(np.uint64) * _MIX)) >> np.uint64(20)).astype(np.uint8).tobytes()


def short_list(members: np.ndarray) -> bytes:
    """The members of a set of at most ``SMALL`` in four bytes each, none of them 0; nothing for a larger set."""
    return ((members >> np.uint64(32)) | np.uint64(1)).astype(np.uint32).tobytes() if len(members) <= SMALL else b""


def _read_sets(texts: DataFrame, similarity: float, depth: int, runs: int) -> DataFrame:
    """For each row the hash of its word runs, their sketch, short list and path ends; nothing for a text without words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in slices(batches):
            if len(known) > 500_000:
                known.clear()
            found = []
            for row, text in zip(batch.column("row_number").to_pylist(), batch.column("text").to_pylist(), strict=True):
                members = word_runs(text or "", known)
                if len(members):
                    found.append((row, xxhash.xxh3_128_digest(members.tobytes()), sketch(members),
                                  short_list(members), path_ends(members, similarity, depth, runs).view(np.int64)))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["row", "same", "sketch", "short", "ends"])

    return texts.select("row_number", "text").mapInArrow(
        read, "row long, same binary, sketch binary, short binary, ends array<long>")


def _in_block_pairs(members: DataFrame, blocks: Column) -> DataFrame:
    """Deal each group's members to ``blocks`` blocks, and every block to its meeting with each other one.

    Adds the member's own ``block`` and the meeting's ``low`` and ``high`` block. A
    group of one block has one meeting. Of several, each block also meets itself.
    """
    return (members.withColumn("blocks", blocks.cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))


def _forest(rows: np.ndarray, sketches: np.ndarray, short: np.ndarray, least: int,
            similarity: float) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest over the rows that are similar by their short lists or alike in ``least`` places."""
    rest, sizes = np.arange(len(rows)), np.count_nonzero(short, axis=1)
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            at = todo.pop()
            alike = np.count_nonzero(sketches[rest] == sketches[at], axis=1) >= least
            size, others = sizes[at], sizes[rest]
            listed = np.flatnonzero(~alike & (np.minimum(size, others) >= similarity * np.maximum(size, others) - 1e-9)
                                    & (others > 0))
            if size and len(listed):
                shared = np.isin(short[rest[listed]], short[at, :size]).sum(1)
                alike[listed] = shared >= similarity * (size + others[listed] - shared) - 1e-9
            found, rest = rest[alike], rest[~alike]
            for other in found.tolist():
                yield rows[at], rows[other]
                todo.append(other)


def _met(members: DataFrame, similarity: float, likely: float) -> DataFrame:
    """Links that keep together the documents of each path end whose short lists or sketches are alike.

    Every document is compared until it is linked, and only the links of a
    spanning forest are passed on, fewer than the documents that came. Most
    ends are shared by two documents, so a task takes its ends in order from one
    stream of rows instead of a group at a time.
    """
    least, key = int(likely * SKETCH), ["end", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table, keep_last: bool) -> tuple[list[tuple[int, int]], pa.Table]:
            keys = np.stack([table.column(name).to_numpy().astype(np.int64) for name in key])
            bounds = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
            done = bounds[-1] if keep_last else table.num_rows
            if not keep_last:
                bounds.append(done)
            rows = table.column("row").to_numpy()[:done]
            sketches = np.frombuffer(b"".join(table.column("sketch").slice(0, done).to_pylist()), np.uint8)
            sketches = sketches.reshape(-1, SKETCH)
            short = np.frombuffer(b"".join(
                [x.ljust(4 * SMALL, b"\0") for x in table.column("short").slice(0, done).to_pylist()]), np.uint32)
            short = short.reshape(-1, SMALL)
            links = [link for a, b in zip(bounds, bounds[1:], strict=False) if b - a > 1
                     for link in _forest(rows[a:b], sketches[a:b], short[a:b], least, similarity)]
            return links, table.slice(done)

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            if table.num_rows:
                links, held = linked(table, keep_last=True)
                yield _edges(links)
        if held is not None and held.num_rows:
            yield _edges(linked(held, keep_last=False)[0])

    return members.repartition(*key).sortWithinPartitions(*key, "row").select(*key, "row", "sketch", "short").mapInArrow(
        compare, "src long, dst long")


def _edges(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["src", "dst"])


def _compared(members: DataFrame, similarity: float) -> DataFrame:
    """Exact links between the texts of a meeting: each one's number, and a spanning forest as ``near``."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        known: dict[str, int] = {}
        sets = [word_runs(text, known) for text in group["text"]]
        rows, block, sizes = group["row"].to_numpy(), group["block"].to_numpy(), np.array([len(x) for x in sets])
        apart = group["low"].iloc[0] != group["high"].iloc[0]
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        order = np.argsort(codes, kind="stable")
        holders = np.repeat(np.arange(len(rows)), sizes)[order]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        links, forest, tree, at = np.zeros(len(rows), np.int64), [], np.arange(len(rows)), 0
        for i, size in enumerate(sizes):
            mine = codes[at:at + size]
            at += size
            shared = np.bincount(np.concatenate([holders[bounds[c]:bounds[c + 1]] for c in mine]), minlength=len(rows))
            alike = shared >= similarity * (size + sizes - shared) - 1e-9
            alike[i] = False
            if apart:
                alike &= block != block[i]
            links[i] = alike.sum()
            # One link to each tree of the forest that this text touches, whose trees then are one.
            trees, first = np.unique(tree[alike], return_index=True)
            for other in np.flatnonzero(alike)[first[trees != tree[i]]]:
                forest.append((rows[i], 0, rows[other]))
            tree[np.isin(tree, trees)] = tree[i]
        return pd.DataFrame([*zip(rows, links, [None] * len(rows), strict=True), *forest],
                            columns=["row", "links", "near"]).astype({"near": "Int64"})

    return members.groupBy("group", "low", "high").applyInPandas(compare, "row long, links long, near long")


def _similar_rows(rows: DataFrame, similarity: float, recall: float, block_chars: int, block_rows: int) -> DataFrame:
    """``row``, ``class`` and ``n_links`` of every numbered row that has words."""
    number = max(2, rows.count())
    depth = max(3, round(math.log(number) / 3))
    read = written(_read_sets(rows, similarity, depth, runs_needed(similarity, depth, recall)), "word-runs")
    # One row stands for all copies of a text.
    copies = written(read.groupBy("same").agg(F.min("row").alias("row")), "texts")
    ends = read.join(copies.select("row"), "row", "left_semi").select("row", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.count("*").alias("n")).filter("n > 1")
    met = ends.join(shared, "end").join(read.select("row", "sketch", "short"), "row")
    links = _met(_in_block_pairs(met, F.ceil(F.col("n") / block_rows)), similarity, 0.8 * similarity)
    groups = written(connected_components(links), "groups").toDF("row", "group")

    texts = written(rows.select(F.col("row_number").alias("row"), "text").join(groups, "row"), "candidates")
    sizes = written(texts.groupBy("group").agg(F.sum(F.length("text")).alias("chars")), "group-sizes")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("chars") / block_chars))
    compared = written(_compared(_in_block_pairs(texts.join(sizes, "group"), blocks), similarity), "compared")
    classes = connected_components(
        compared.filter("near IS NOT NULL").select(F.col("row").alias("src"), F.col("near").alias("dst")))
    labelled = (copies.join(compared.groupBy("row").agg(F.sum("links").alias("n_links")), "row", "left")
                .join(classes.toDF("row", "class"), "row", "left")
                .select("same", F.coalesce("class", "row").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return read.select("row", "same").join(labelled, "same").select("row", "class", "n_links")


def similar_documents(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99,
                      block_chars: int = 20_000_000, block_rows: int = 20_000) -> DataFrame:
    """Group the documents whose sets of five-word runs have a Jaccard similarity of ``similarity`` or more.

    Returns the rows and columns of ``docs``, which needs ``doc_id`` and
    ``text``, with ``row_number``, ``class_id``, ``n_links`` and ``is_first``
    added; a column of ``docs`` with one of these names gives way. Rows linked
    directly or through others share a ``class_id``, which is the ``doc_id`` of
    the one row in the class that ``is_first``: the smallest. ``n_links`` counts
    the different texts that are similar to this one. Texts with the same word
    runs are one text and always share a class. A text without words, null
    included, is in a class of its own. An empty table gives no rows.

    Candidates that belong together are compared in one task up to
    ``block_rows`` sketches or ``block_chars`` characters of text. Larger groups
    are cut into blocks, and each pair of blocks is a task.
    """
    rows = numbered(docs.drop("class_id", "n_links", "is_first"))
    found = written(_similar_rows(rows, similarity, recall, block_chars, block_rows), "similar")
    ids = rows.select(F.col("row_number").alias("row"), "doc_id").join(found, "row", "left").select(
        "row", "doc_id", F.coalesce("class", "row").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    # Written, so that the join reads both sides as they are and a very large class can be split over tasks.
    first = written(ids.groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")), "class-firsts")
    return rows.join(ids.join(first, "class").select(
        F.col("row").alias("row_number"), F.col("first.doc_id").alias("class_id"), "n_links",
        (F.col("row") == F.col("first.row")).alias("is_first")), "row_number")
