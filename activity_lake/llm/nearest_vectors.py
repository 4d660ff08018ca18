"""Exact top-k search by inner product with a pair of cover trees.

Queries and candidates are dealt out in blocks; each task indexes one block of
either and walks both trees together. A node covers its vectors within a radius
of its centre, which bounds every inner product between two nodes; a pair of
nodes is dropped when that bound is below the worst kth score of the queries in
it. Each task keeps its best k candidates per query, and the best of all blocks
are the result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 512
FAN_OUT = 16
QUERY_BLOCK = 4000
CANDIDATE_BLOCK = 20_000


@dataclass
class CoverNode:
    """``rows`` of a matrix, all within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[CoverNode] = field(default_factory=list)


def _closer(
    members: np.ndarray, centres: list[np.ndarray], owner: np.ndarray | None = None, nearest: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(closest centre of each member, its distance), or an update for the last centre."""
    if owner is None:
        owner, nearest = np.zeros(len(members), np.int64), np.full(len(members), np.inf)
        new = range(len(centres))
    else:
        new = [len(centres) - 1]
    for i in new:
        distance = np.linalg.norm(members - centres[i], axis=1)
        owner = np.where(distance < nearest, i, owner)
        nearest = np.minimum(nearest, distance)
    return owner, nearest


def cover_tree(vectors: np.ndarray) -> CoverNode:
    """Cover tree over the rows of ``vectors``.

    The centres of a node's children are vectors of the node that lie apart by
    more than half its radius. Where vectors spread so evenly that this would take
    more than ``FAN_OUT`` centres, that many are picked among all vectors, so that
    the tree stays flat, and their radii are as wide as need be.
    """

    def node(rows: np.ndarray, centre: np.ndarray) -> CoverNode:
        distance = np.linalg.norm(vectors[rows] - centre, axis=1)
        return CoverNode(centre, float(distance.max(initial=0)), rows)

    root = node(np.arange(len(vectors)), vectors[0])
    open_nodes = [root]
    while open_nodes:
        parent = open_nodes.pop()
        if len(parent.rows) <= LEAF:
            continue
        if parent.radius == 0:  # equal vectors: any split is as good
            parts = np.array_split(parent.rows, -(-len(parent.rows) // LEAF))
            parent.children = [CoverNode(parent.centre, 0.0, part) for part in parts]
            continue
        members = vectors[parent.rows]
        centres = [parent.centre]
        owner, nearest = _closer(members, centres)
        while nearest.max() > parent.radius / 2 and len(centres) < FAN_OUT:
            centres.append(members[nearest.argmax()])
            owner, nearest = _closer(members, centres, owner, nearest)
        if nearest.max() > parent.radius / 2:
            # The far-off centres stay, so that every child is smaller than its parent.
            centres = [*centres[: FAN_OUT // 2], *members[:: -(-len(members) // FAN_OUT)]]
            owner, nearest = _closer(members, centres)
        parts = [(parent.rows[owner == i], centre) for i, centre in enumerate(centres)]
        parent.children = [node(rows, centre) for rows, centre in parts if len(rows)]
        open_nodes.extend(parent.children)
    return root


class BestScores:
    """The k best candidates of each query so far; smaller ids win ties."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take over what is good enough of ``scores`` (queries x ids)."""
        needed = self.scores[queries, -1:]
        if scores.shape[1] > self.k + 1 and np.count_nonzero(scores >= needed) > 2 * self.k * len(queries):
            # One more than k, as the query itself may be among them.
            needed = np.maximum(needed, np.partition(scores, -self.k - 1, axis=1)[:, [-self.k - 1]])
        good = (scores >= needed) & (ids != self.query_ids[queries, None])
        row, column = np.nonzero(good)
        changed = np.unique(row)
        old = self.scores[queries[changed]], self.ids[queries[changed]]
        row = np.concatenate([np.repeat(changed, self.k), row])
        score = np.concatenate([old[0].ravel(), scores[good]])
        number = np.concatenate([old[1].ravel(), ids[column]])
        order = np.lexsort((number, -score, row))
        row, score, number = row[order], score[order], number[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < self.k
        self.scores[queries[changed]] = score[best].reshape(-1, self.k)
        self.ids[queries[changed]] = number[best].reshape(-1, self.k)


def search_trees(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> BestScores:
    """The ``k`` best candidates of each query, by walking both trees together."""
    best = BestScores(query_ids, k)
    if not len(queries) or not len(candidates):
        return best

    def bound(q: CoverNode, c: CoverNode) -> float:
        product = float(q.centre @ c.centre)
        spread = q.radius * np.linalg.norm(c.centre) + c.radius * np.linalg.norm(q.centre)
        return product + spread + q.radius * c.radius

    roots = cover_tree(queries), cover_tree(candidates)
    pairs = [(bound(*roots), *roots)]
    while pairs:
        most, q, c = pairs.pop()
        # Scores are integers, so half of one is ample for rounding.
        if most + 0.5 < best.scores[q.rows, -1].min():
            continue
        if not q.children and not c.children:
            best.offer(q.rows, ids[c.rows], queries[q.rows] @ candidates[c.rows].T)
            continue
        split_query = bool(q.children) and (not c.children or q.radius > c.radius)
        below = [(x, c) for x in q.children] if split_query else [(q, x) for x in c.children]
        # The most promising pair is walked first and raises the bar for the others.
        pairs.extend(sorted(((bound(*pair), *pair) for pair in below), key=lambda pair: pair[0]))
    return best


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return table.column("id").to_numpy(), values.reshape(len(vectors), -1 if len(values) else 0)


def top_inner_products(
    vectors: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    ``is_query`` is an SQL condition on ``id``. Components are scaled by 64 and
    rounded down; the score is the inner product of these integers, exact below
    2**53. Candidates are all vectors but the query's own, ties go to the smaller
    id. Vectors that are null or have a null or non-finite component take no part,
    nor do rows without id; vectors of another length are no candidates. Rows that
    repeat an id count once, with the smallest of their vectors. Fewer than ``k``
    candidates are all returned.
    """
    usable = "vector is not null and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    points = (
        vectors.select(
            F.col(f"`{id_column}`").cast("long").alias("id"),
            F.col(f"`{vector_column}`").cast("array<double>").alias("vector"),
        )
        .filter(f"id is not null and {usable}")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("vector", F.expr("transform(vector, x -> cast(floor(64 * x) as double))"))
        .withColumn("length", F.size("vector"))
    )
    counts = points.agg(F.count("*").alias("all"), F.count_if(F.expr(is_query)).alias("queries")).first()
    blocks = {"c": -(-counts["all"] // CANDIDATE_BLOCK) or 1, "q": -(-counts["queries"] // QUERY_BLOCK) or 1}

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")).withColumn(other, every)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_ids, query_vectors = _matrix(queries)
        best = search_trees(query_ids, query_vectors, *_matrix(candidates), k)
        found = np.isfinite(best.scores)
        limit = 2.0**62
        columns = {
            "query_id": np.repeat(query_ids, found.sum(axis=1)),
            "vec_id": best.ids[found],
            "score": np.clip(best.scores[found], -limit, limit).astype(np.int64),
        }
        return pa.table(columns)

    keys = ("length", "q", "c")
    found = (
        dealt(points.filter(is_query), "q", "c")
        .groupBy(*keys)
        .cogroup(dealt(points, "c", "q").groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
