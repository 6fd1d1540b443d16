"""Exact search for the largest inner products, by branch and bound over ball trees.

Vectors are dealt to shards, and each shard is a tree of balls. A ball's centre
and radius bound the inner product of a query with anything inside. Balls are
visited from the largest bound down, and one whose bound is under the query's
k-th best score so far is skipped. Each query first searches one shard; the
k-th score found there is shared with the searches of all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagedoor.llm.frames import written

LEAF = 128
NONE = -np.iinfo(np.int64).max


def ball_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, int]], np.ndarray, np.ndarray]:
    """Row order, nodes as (begin, end, left, right), and each node's centre and radius.

    A node is halved at the median along the line between two of its rows that
    lie far apart; ``left`` is -1 for a leaf.
    """
    order, nodes, centres, radii = np.arange(len(vectors)), [], [], []

    def add(begin: int, end: int) -> int:
        rows = vectors[order[begin:end]]
        centres.append(rows.mean(0))
        away = np.sqrt(((rows - centres[-1]) ** 2).sum(1))
        radii.append(away.max())
        nodes.append((begin, end, -1, -1))
        return int(away.argmax())

    far = [add(0, len(vectors))]
    at = 0
    while at < len(nodes):
        begin, end, _, _ = nodes[at]
        if end - begin > LEAF and radii[at] > 0:
            rows = vectors[order[begin:end]]
            one = rows[far[at]]
            other = rows[((rows - one) ** 2).sum(1).argmax()]
            middle = (end - begin) // 2
            order[begin:end] = order[begin:end][np.argpartition(rows @ (other - one), middle)]
            nodes[at] = (begin, end, len(nodes), len(nodes) + 1)
            far += [add(begin, begin + middle), add(begin + middle, end)]
        at += 1
    return order, nodes, np.array(centres), np.array(radii)


def best_inner_products(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, tree: tuple,
                        k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query its ``k`` best (score, id) in one shard, ties to the smaller id.

    ``own`` are ids that are no candidates of their query. Scores under
    ``least`` need not be found; places without a find hold ``NONE``.
    """
    nodes, centres, radii = tree
    scores, found = np.full((len(queries), k), NONE), np.full((len(queries), k), np.iinfo(np.int64).max)
    # Rounding of the bounds must never hide a true candidate.
    bounds = queries @ centres.T + np.sqrt((queries ** 2).sum(1))[:, None] * radii[None, :]
    bounds += 1e-6 * (1 + np.abs(bounds))
    todo = [(0, np.arange(len(queries)))]
    while todo:
        node, active = todo.pop()
        active = active[bounds[active, node] >= np.maximum(scores[active, -1], least[active])]
        if not len(active):
            continue
        begin, end, left, right = nodes[node]
        if left >= 0:
            # The side with the larger bound for most queries is searched first.
            near = left if (bounds[active, left] >= bounds[active, right]).mean() >= 0.5 else right
            todo += [(left + right - near, active), (near, active)]
            continue
        here = np.rint(queries[active] @ vectors[begin:end].T).astype(np.int64)
        here[own[active][:, None] == ids[None, begin:end]] = NONE
        better = (here >= np.maximum(scores[active, -1], least[active])[:, None]).any(1)
        active, here = active[better], here[better]
        if end - begin > 4 * k:
            # Equal scores at the cut are kept with their smallest ids, since rows of a leaf stand in id order.
            kept = np.argsort(-here, axis=1, kind="stable")[:, :k]
            here, names = np.take_along_axis(here, kept, 1), ids[begin:end][kept]
        else:
            names = np.broadcast_to(ids[begin:end], here.shape)
        both, names = np.concatenate([scores[active], here], 1), np.concatenate([found[active], names], 1)
        order = np.lexsort((names, -both), axis=1)[:, :k]
        scores[active], found[active] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
    return scores, found


FOUND_SCHEMA = "query_id long, vec_id long, score long"


def _searched(shards: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Search each block of queries in the shard it is sent to, both in one task of bounded size."""

    def matrix(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return rows["vec_id"].to_numpy(np.int64), np.array(rows["vector"].tolist(), np.float64)

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, vectors = matrix(shard.sort_values("vec_id", kind="stable"))
        order, nodes, *balls = ball_tree(vectors)
        for begin, end, left, _ in nodes:
            if left < 0:
                order[begin:end].sort()
        own, queries = matrix(block)
        scores, found = best_inner_products(
            queries, own, ids[order], vectors[order], (nodes, *balls), k, block["least"].to_numpy(np.int64))
        row, place = np.nonzero(scores > NONE)
        return pd.DataFrame({"query_id": own[row], "vec_id": found[row, place], "score": scores[row, place]})

    key = ["size", "shard", "block"]
    return shards.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(search, FOUND_SCHEMA)


def largest_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 16_384,
                           block_rows: int = 8_192) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, exactly.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers whose
    inner products stay under 2^53. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``, and a query's
    own ``vec_id`` is no candidate. Rows with a null id or vector, or with a null
    inside, take no part; vectors meet only others of their length. A repeated
    row counts once. With fewer than ``k`` candidates all are returned, without
    any there are no rows, and other columns are ignored.

    A task compares one shard of about ``shard_rows`` candidates with one block
    of about ``block_rows`` queries.
    """
    def valid(rows: DataFrame, name: str) -> DataFrame:
        whole = rows.select("vec_id", "vector").filter(
            "vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").dropDuplicates()
        return written(whole.withColumn("size", F.size("vector")), name)

    def dealt(rows: DataFrame, name: str, parts: int) -> DataFrame:
        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))

    def all_of(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    candidates, queries = valid(candidates, "candidates"), valid(queries, "queries")
    n_shards = max(1, -(-candidates.count() // shard_rows))
    n_blocks = max(1, -(-queries.count() // block_rows))
    shards = dealt(candidates, "shard", n_shards).select("*", all_of("block", n_blocks))
    asked = dealt(queries, "block", n_blocks).withColumn("home", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_shards)).cast("int"))

    first = written(_searched(shards, asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(int(NONE))), k),
                    "first-found")
    shared = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = asked.join(shared, "vec_id", "left").fillna(int(NONE), ["least"]).select(
        "*", all_of("shard", n_shards)).filter("shard != home")
    found = first.unionByName(_searched(shards, others, k))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
