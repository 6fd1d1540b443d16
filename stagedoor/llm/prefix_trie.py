"""The prefixes that conversations share, as the nodes of a trie with their totals.

Conversations that branch from a common start repeat its turns. Training on the
tree once per node instead of once per conversation saves those tokens, and the
nodes tell how many.

Conversations are sorted by their turns and dealt to shards in that order, so
a shard holds whole subtrees and a busy prefix spans as many shards as it
needs. Each shard numbers its turns densely, packs its trie into a double array
and walks every conversation through it. Only nodes on the way to a shard's first
and last conversation can reach into another shard; these few are merged
afterwards over all shards.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import written
from stagedoor.operators.keys import spread_left_join

# What a shard tells of a node. Nodes that other shards may share have a ``key``, their ``line`` of keys from the
# root, and ``ends``, the ids of the conversations that end there; the totals then leave out such nodes below them.
_NODE = [
    ("key", pa.binary(), "binary"), ("line", pa.list_(pa.binary()), "array<binary>"), ("parent_key", pa.binary(), "binary"),
    ("conv_id", pa.int64(), "long"), ("depth", pa.int64(), "long"), ("parent_conv_id", pa.int64(), "long"),
    ("n_convs", pa.int64(), "long"), ("n_children", pa.int64(), "long"), ("n_leaves", pa.int64(), "long"),
    ("saved_tokens", pa.int64(), "long"), ("chars", pa.int64(), "long"), ("first_end", pa.int64(), "long"),
    ("ends", pa.string(), "string"), ("ends_sha256", pa.string(), "string"),
]
NODE_SCHEMA = ", ".join(f"{name} {kind}" for name, _, kind in _NODE)
RESULT_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
# Free places tried for a node's children before they go to the end of the arrays.
PLACES_TRIED = 16


class DoubleArrayTrie:
    """A static trie over sorted sequences of dense codes.

    The child of state ``s`` by code ``c`` is state ``base[s] + c``, if ``check`` names
    ``s`` there. State 0 is the root; places no state uses have -1 in ``check``.
    ``states`` lists all states, parents before children.
    """

    def __init__(self, paths: list[list[int]]):
        self.base, self.check, self.states = [0], [0], [0]
        self._free = 1
        todo = [(0, 0, len(paths), 0)]
        while todo:
            state, low, high, depth = todo.pop()
            while low < high and len(paths[low]) == depth:
                low += 1
            if low == high:
                continue
            codes, starts = [], []
            for code, rows in itertools.groupby(range(low, high), lambda row: paths[row][depth]):
                codes.append(code)
                starts.append(next(rows))
            base = self.base[state] = self._place(codes)
            for code, first, last in zip(codes, starts, starts[1:] + [high], strict=True):
                self.check[base + code] = state
                self.states.append(base + code)
                todo.append((base + code, first, last, depth + 1))

    def _place(self, codes: list[int]) -> int:
        """A base at which the places of all ``codes`` are free; the arrays grow to hold them."""
        check, lowest = self.check, min(codes)
        while self._free < len(check) and check[self._free] >= 0:
            self._free += 1
        place = self._free
        for _ in range(PLACES_TRIED):
            while place < len(check) and check[place] >= 0:
                place += 1
            if all(place - lowest + c >= len(check) or check[place - lowest + c] < 0 for c in codes):
                break
            place += 1
        else:
            place = len(check)
        missing = place - lowest + max(codes) + 1 - len(check)
        if missing > 0:
            check.extend([-1] * missing)
            self.base.extend([0] * missing)
        return place - lowest

    def walk(self, path: list[int]) -> Iterator[int]:
        """The states that ``path`` passes, the root first."""
        state = 0
        yield state
        for code in path:
            below = self.base[state] + code
            if below >= len(self.check) or self.check[below] != state:
                raise KeyError(code)
            state = below
            yield state


def _dense_paths(turns: pa.ListArray) -> tuple[list[list[int]], list[int], list[bytes]]:
    """Each conversation's turns as dense codes, and by code the turn's characters and its key.

    Codes follow the first turns of all conversations, then the second ones and
    so on, so that the turns after one prefix mostly have codes in a row.
    """
    lengths = np.diff(turns.offsets.to_numpy())
    flat = turns.flatten()
    a, b, chars = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("a", "b", "chars"))
    place = np.arange(len(a)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    by_place = np.argsort(place, kind="stable")
    ids_b, of_b = pd.factorize(b)
    pairs = pd.factorize(a)[0] * max(1, len(of_b)) + ids_b
    codes = np.empty(len(a), np.int64)
    codes[by_place], _ = pd.factorize(pairs[by_place])
    _, first = np.unique(codes, return_index=True)
    keys = np.stack([a[first], b[first]], axis=1).astype("<i8") if len(a) else np.empty((0, 2), "<i8")
    parts = np.split(codes, np.cumsum(lengths)[:-1])
    return [part.tolist() for part in parts], chars[first].tolist(), [key.tobytes() for key in keys]


def _shard_nodes(conv_ids: list[int], turns: pa.ListArray) -> dict[str, list]:
    """The trie nodes of one shard, whose conversations are sorted by turns, then id."""
    paths, chars, turn_keys = _dense_paths(turns)
    trie = DoubleArrayTrie(paths)
    size = len(trie.check)
    n_convs, least, depth, last_turn = [0] * size, [None] * size, [0] * size, [-1] * size
    ends: dict[int, list[int]] = {}
    for conv_id, path in zip(conv_ids, paths, strict=True):
        for state in trie.walk(path):
            n_convs[state] += 1
            least[state] = conv_id if least[state] is None else min(least[state], conv_id)
        ends.setdefault(state, []).append(conv_id)
    for state in trie.states[1:]:
        depth[state] = depth[trie.check[state]] + 1
        last_turn[state] = state - trie.base[trie.check[state]]

    lines: dict[int, list[bytes]] = {}
    for path in (paths[0], paths[-1]):
        line = [b"root"]
        for state, code in zip(trie.walk(path), [*path, None], strict=True):
            lines[state] = list(line)
            if code is not None:
                line.append(xxhash.xxh3_128_digest(line[-1] + turn_keys[code]))

    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for state in reversed(trie.states):
        if state in lines:
            continue
        leaves[state] += not children[state]
        saved[state] += (n_convs[state] - 1) * chars[last_turn[state]]
        above = trie.check[state]
        children[above] += 1
        leaves[above] += leaves[state]
        saved[above] += saved[state]

    rows: dict[str, list] = {name: [] for name, *_ in _NODE}
    for state in trie.states:
        line, above = lines.get(state), trie.check[state]
        ended = sorted(ends.get(state, ()))
        listed = ",".join(map(str, ended))
        shared_above = state and above in lines
        values = (
            line and line[-1], line, lines[above][-1] if shared_above else None,
            least[state], depth[state], None if shared_above or not state else least[above],
            n_convs[state], children[state], leaves[state], saved[state], chars[last_turn[state]] if state else 0,
            ended[0] if line and ended else None, listed if line and ended else None,
            None if line else hashlib.sha256(listed.encode()).hexdigest())
        for column, value in zip(rows.values(), values, strict=True):
            column.append(value)
    return rows


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        rows = _shard_nodes(table["conv_id"].to_pylist(), pa.concat_arrays(table["turns"].chunks))
        whole = pa.RecordBatch.from_arrays([pa.array(rows[name], kind) for name, kind, _ in _NODE],
                                           names=[name for name, *_ in _NODE])
        for start in range(0, whole.num_rows, 10_000):
            yield whole.slice(start, 10_000)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's lists of ids, which arrive in order; one list is held at a time."""
    key, digest = None, None
    one = lambda: pa.RecordBatch.from_arrays(
        [pa.array([key], pa.binary()), pa.array([digest.hexdigest()], pa.string())], names=["key", "ends_sha256"])
    for batch in batches:
        for row_key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if row_key != key:
                if key is not None:
                    yield one()
                key, digest = row_key, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if key is not None:
        yield one()


def _merged(shared: DataFrame) -> DataFrame:
    """Nodes that several shards may hold, once each with their totals over all shards."""
    nodes = written(shared.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("line").alias("line"),
        F.first("parent_key").alias("parent_key"), F.first("chars").alias("chars"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "shared-nodes")
    more = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    nodes = nodes.join(more, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    below = nodes.select(
        F.explode("line").alias("key"),
        (F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = below.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = shared.filter("ends IS NOT NULL").select("key", "first_end", "ends").repartition("key").sortWithinPartitions(
        "key", "first_end").select("key", "ends").mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("n_leaves", "saved_tokens").join(totals, "key").join(ends, "key", "left").join(
        parents, "parent_key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def _turn_key(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
                    F.length(text).cast("long").alias("chars"))


def shared_prefixes(conversations: DataFrame, convs_per_shard: int = 50_000) -> DataFrame:
    """Every prefix of the conversations once, with the totals of the subtree below it.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with ``role`` and
    ``text``; other columns are ignored. Returns one row per distinct sequence of
    first turns, that of no turns included: ``conv_id``, the smallest id of the
    conversations that start so; ``depth``, its turns; ``parent_conv_id``, the
    ``conv_id`` of the prefix one turn shorter; ``n_convs``; ``n_children``, the prefixes
    one turn longer; ``n_leaves``, the prefixes in its subtree that none continues;
    ``saved_tokens``, the characters saved in its subtree by keeping each prefix's
    last turn once; and ``ends_sha256``, a digest of the ids of conversations that
    end there, ascending and joined by commas.

    A null role or text counts as empty, and null or no turns as a conversation
    of none. Rows without an id are left out, and repeated rows count once; rows
    that share only the id are conversations of their own. An empty table gives
    no rows. A task holds the turn hashes of ``convs_per_shard`` conversations.
    """
    turns = F.coalesce(F.transform("turns", _turn_key), F.array().cast("array<struct<a:bigint,b:bigint,chars:bigint>>"))
    convs = written(conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns")).distinct(), "turn-keys")
    shards = max(1, -(-convs.count() // convs_per_shard))
    nodes = written(convs.repartitionByRange(shards, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                    .mapInArrow(_build_shards, NODE_SCHEMA), "trie-nodes")
    shared = written(_merged(nodes.filter("key IS NOT NULL")).select("key", *RESULT_COLUMNS), "merged-nodes")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    own = spread_left_join(nodes.filter("key IS NULL"), parents, ["parent_key"], "conv_id").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    return own.select(RESULT_COLUMNS).unionByName(shared.select(RESULT_COLUMNS))
