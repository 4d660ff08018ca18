"""Hard negatives for training embeddings, by threshold joins over a partial index.

An anchor's positives are its nearest vectors of the same label. Its hard
negatives are the nearest ones of other labels whose score lies in a window just
below that of a positive.

Both are found by joins that return all pairs above a threshold. The index of the
candidates holds their dimensions in blocks, the strongest first, and leaves out
the last ones of a vector where the norm of what is left could not lift any pair
over the threshold. Scores are summed up block by block; a candidate is dropped
once its sum and the remaining norms stay below the threshold of every anchor. The
threshold starts high and is lowered for the anchors whose windows are not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.llm.intermediate import saved

DIMENSIONS_AT_ONCE = 8
ANCHORS_AT_ONCE = 256
ANCHOR_BLOCK = 4000
CANDIDATE_BLOCK = 20_000

#: Thresholds for positives, as shares of the greatest score that an anchor could have.
_SHARES = (0.5, 0.25, -np.inf)
#: Thresholds for negatives, as shares of the score of an anchor's last positive.
_STEPS = (1.0, 0.9, 0.0)


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each row from the start of each block of dimensions to the end, and a last 0."""
    squares = np.add.reduceat(vectors**2, range(0, vectors.shape[1], DIMENSIONS_AT_ONCE), axis=1)
    return np.sqrt(np.cumsum(np.pad(squares, ((0, 0), (0, 1)))[:, ::-1], axis=1)[:, ::-1])


class PartialIndex:
    """Candidate vectors in blocks of dimensions, for joins by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.order = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.norms = _rest_norms(self.vectors)

    def at_least(self, anchors: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Scores of all pairs (anchors x candidates), with minus infinity where below ``floors``."""
        anchors = anchors[:, self.order]
        norms = _rest_norms(anchors)
        # Components are integers, so half of one is ample for rounding.
        low = floors[:, None] - 0.5
        # From this block on, a candidate's dimensions are left out of the index.
        indexed = (self.norms[:, :-1] * norms[:, 0].max() >= low.min()).sum(axis=1)
        scores = np.zeros((len(anchors), len(self.ids)))
        hopeful = np.ones(len(self.ids), bool)

        def add(block: int, rows: np.ndarray) -> None:
            part = slice(block * DIMENSIONS_AT_ONCE, (block + 1) * DIMENSIONS_AT_ONCE)
            scores[:, rows] += anchors[:, part] @ self.vectors[rows, part].T

        def drop_hopeless(rows: np.ndarray, summed: np.ndarray) -> None:
            """Drop those of ``rows`` that their remaining norms cannot lift; ``summed`` blocks are in their scores."""
            most = scores[:, rows] + norms[:, summed] * self.norms[rows, summed]
            hopeful[rows] = (most >= low).any(axis=0)

        blocks = self.norms.shape[1] - 1
        for block in range(blocks):
            rows = np.flatnonzero(hopeful & (indexed > block))
            add(block, rows)
            if block % 2:
                drop_hopeless(rows, np.full(len(rows), block + 1))
        rows = np.flatnonzero(hopeful)
        drop_hopeless(rows, indexed[rows])
        for block in range(blocks):
            add(block, np.flatnonzero(hopeful & (indexed <= block)))
        scores[:, ~hopeful] = -np.inf
        scores[scores < floors[:, None]] = -np.inf
        return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest finite scores of each row, ties by smaller id."""
    worst = scores.shape[1] - min(k, scores.shape[1])
    needed = np.partition(scores, worst, axis=1)[:, [worst]]
    row, column = np.nonzero((scores >= needed) & np.isfinite(scores))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _portions(anchors: pa.Table) -> Iterator[pa.Table]:
    for start in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
        yield anchors.slice(start, ANCHORS_AT_ONCE)


def nearest_of_block(anchors: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of each anchor but itself: (anchor_id, positive_id, score)."""
    found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    if candidates.num_rows:
        index = PartialIndex(candidates["id"].to_numpy(), _matrix(candidates["vector"]))
        for portion in _portions(anchors):
            ids, vectors = portion["id"].to_numpy(), _matrix(portion["vector"])
            most = np.linalg.norm(vectors, axis=1) * index.norms[:, 0].max()
            for share in _SHARES:
                floors = most * share if np.isfinite(share) else np.full(len(ids), share)
                scores = index.at_least(vectors, floors)
                scores[ids[:, None] == index.ids] = -np.inf
                full = (np.isfinite(scores).sum(axis=1) >= k) | (share == _SHARES[-1])
                row, column = _best(scores[full], index.ids, k)
                found[0].append(ids[full][row])
                found[1].append(index.ids[column])
                found[2].append(scores[full][row, column])
                ids, vectors, most = ids[~full], vectors[~full], most[~full]
                if not len(ids):
                    break
    columns = [np.concatenate(parts) for parts in found]
    return pa.table({"anchor_id": columns[0], "positive_id": columns[1], "score": columns[2]})


def negatives_of_block(anchors: pa.Table, candidates: pa.Table, k: int, least: int) -> pa.Table:
    """The ``k`` best candidates of another label in the window below each positive of each anchor.

    Gives (anchor_id, positive_id, negative_id, positive_score, negative_score).
    """
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),) * 2]
    if candidates.num_rows:
        index = PartialIndex(candidates["id"].to_numpy(), _matrix(candidates["vector"]))
        labels = candidates["label"].to_numpy()
        for portion in _portions(anchors):
            ids, vectors, own = portion["id"].to_numpy(), _matrix(portion["vector"]), portion["label"].to_numpy()
            positives = portion["positives"].to_pylist()
            width = max(map(len, positives))
            tops = np.full((len(ids), width), np.nan)  # no window where an anchor has fewer positives
            names = np.zeros((len(ids), width), np.int64)
            for row, pairs in enumerate(positives):
                tops[row, : len(pairs)] = [pair["score"] for pair in pairs]
                names[row, : len(pairs)] = [pair["positive_id"] for pair in pairs]
            for step in _STEPS:
                # The last step reaches the bottom of every window.
                bottom = np.nanmin(tops, axis=1)
                floors = np.maximum(bottom * step, np.floor(bottom * least / 100))
                scores = index.at_least(vectors, floors)
                scores[own[:, None] == labels] = -np.inf
                full, best = np.ones(len(ids), bool), []
                for place in range(width):
                    top = tops[:, [place]]
                    inside = np.where((100 * scores >= least * top) & (scores <= top), scores, -np.inf)
                    enough = np.isfinite(inside).sum(axis=1) >= k
                    full &= enough | np.isnan(top[:, 0]) | (step == _STEPS[-1])
                    row, column = _best(inside, index.ids, k)
                    best.append((row, np.full(len(row), place), column))
                row, place, column = (np.concatenate(parts) for parts in zip(*best, strict=True))
                done = full[row]
                row, place, column = row[done], place[done], column[done]
                found.append((ids[row], names[row, place], index.ids[column], tops[row, place], scores[row, column]))
                ids, vectors, own, tops, names = (part[~full] for part in (ids, vectors, own, tops, names))
                if not len(ids):
                    break
    kinds = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
    return pa.table({name: np.concatenate(parts) for name, parts in zip(kinds, zip(*found, strict=True), strict=True)})


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``is_anchor`` is an SQL condition on ``id``. An anchor's positives are its
    ``positives`` best other vectors of the same label. For each, the ``negatives``
    best vectors of other labels are returned whose score is at least
    ``least_percent`` of the positive's and not above it. Components are multiplied by
    ``scale`` and rounded down; a score is the inner product of these integers, exact
    below 2**53. Ties go to the smaller id.

    Rows without id or label, and vectors that are null or have a null or non-finite
    component, take no part; vectors of another length than the anchor's are no
    candidates. Rows that repeat an id count once, with the smallest label and
    vector. Fewer positives or negatives than asked for are all returned, so an anchor
    without any has no row. A positive with a score below 0 has no window.
    """
    usable = "vector is not null and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    points = saved(
        vectors.select(
            F.col(f"`{id_column}`").cast("long").alias("id"),
            F.col(f"`{label_column}`").cast("string").alias("label"),
            F.col(f"`{vector_column}`").cast("array<double>").alias("vector"),
        )
        .filter(f"id is not null and label is not null and size(vector) > 0 and {usable}")
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("point"))
        .select(
            "id",
            F.xxhash64("point.label").alias("label"),
            F.expr(f"transform(point.vector, x -> cast(floor({scale} * x) as double))").alias("vector"),
            F.size("point.vector").alias("length"),
        )
    )
    anchors = points.filter(is_anchor)
    counts = points.agg(F.count("*").alias("all"), F.count_if(F.expr(is_anchor)).alias("anchors")).first()
    blocks = {"c": -(-counts["all"] // CANDIDATE_BLOCK) or 1, "a": -(-counts["anchors"] // ANCHOR_BLOCK) or 1}

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")).withColumn(other, every)

    alike = ("label", "length", "a", "c")
    near = (
        dealt(anchors, "a", "c")
        .groupBy(*alike)
        .cogroup(dealt(points, "c", "a").groupBy(*alike))
        .applyInArrow(lambda a, c: nearest_of_block(a, c, positives), "anchor_id long, positive_id long, score double")
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    windows = (
        near.withColumn("rank", F.row_number().over(order))
        .filter((F.col("rank") <= positives) & (F.col("score") >= 0))
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    )
    any_label = ("length", "a", "c")
    found = (
        dealt(saved(anchors.join(windows, "id")), "a", "c")
        .groupBy(*any_label)
        .cogroup(dealt(points, "c", "a").groupBy(*any_label))
        .applyInArrow(
            lambda a, c: negatives_of_block(a, c, negatives, least_percent),
            "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double",
        )
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= negatives)
        .select(
            "anchor_id", "positive_id", "rank", "negative_id",
            F.col("positive_score").cast("long").alias("positive_score"),
            F.col("negative_score").cast("long").alias("negative_score"),
        )
    )
