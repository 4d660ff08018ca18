"""Toxic passages: the highest-scoring segments of a text, judged by extreme values.

Each word has a score: how much likelier it is in toxic texts than in others, as
log-odds under a Dirichlet prior by which the word says nothing about toxicity. A word
counts by its best form, itself or one of its beginnings, so that inflected and
compound words that were never seen are known by their stem. The score is lowered by
its own uncertainty, so that rare words that happen to stand in a toxic text count
for nothing, and every word costs a little, so that scores of ordinary text drift
downwards. One scan then finds all segments that no longer
or shorter one beats.

In ordinary text of n words, the number of segments that reach a score S falls like
n * exp(-decay * S), where ``decay`` follows from the scores of ordinary words. That
makes segments of short and long texts comparable; the evidence of a text's best
segments is turned into a score from 0 to 1 by the labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from activity_lake.llm.intermediate import saved
from activity_lake.llm.text_arrays import text_slices

_WORD = re.compile(r"[^\W\d_]+")

#: Lengths of the beginnings by which a longer word is known.
STEMS = (4, 5, 6)
#: What every word of a segment costs.
COST = 0.2
#: Standard errors by which a word's log-odds are lowered.
CAUTION = 2.0
#: Weight of the prior, in texts with the word.
PRIOR_TEXTS = 10.0

JUDGED = "evidence double, toxic_passages array<struct<start:int,end:int,score:double>>"


def _forms(word: str) -> list[str]:
    """A word and its beginnings, these marked by a hyphen, which no word has."""
    return [word, *(f"{word[:size]}-" for size in STEMS if len(word) > size)]


@dataclass(frozen=True)
class ToxicityModel:
    """``scores`` of word forms above zero, the ``decay`` of chance segments, and the cut of the evidence."""

    scores: dict[str, float]
    decay: float
    cut: float

    def _score(self, word: str) -> float:
        return max((self.scores[form] for form in _forms(word) if form in self.scores), default=0.0)

    def segments(self, text: str, known: dict[str, float]) -> tuple[int, list[tuple[int, int, float]]]:
        """(number of words, all maximal segments as (start, end, score) in characters).

        ``known`` keeps the scores of words from one text to the next.
        """
        hits, number = [], 0
        for number, found in enumerate(_WORD.finditer(text), 1):
            word = found[0]
            score = known.get(word)
            if score is None:
                score = known[word] = self._score(word.lower())
            if score:
                hits.append((number, found.start(), found.end(), score - COST))
        # Each open segment: score before it, score after it, nearest earlier one that began lower, start, end.
        kept: list[tuple[float, float, int, int, int]] = []
        total, last = 0.0, 0
        for place, start, end, score in hits:
            before = total - COST * (place - last - 1)
            total, last = before + score, place
            while True:
                lower = len(kept) - 1
                while lower >= 0 and kept[lower][0] >= before:
                    lower = kept[lower][2]
                if lower < 0 or kept[lower][1] >= total:
                    break
                before, start = kept[lower][0], kept[lower][3]
                del kept[lower:]
            kept.append((before, total, lower, start, end))
        return number, [(start, end, after - before) for before, after, _, start, end in kept]

    def evidence(self, words: int, scores: Iterable[float]) -> float:
        """How far the best segments lie above chance in ``words`` words: the highest of the sums of 1, 2, ... of them."""
        above = sorted((self.decay * score - math.log(words) for score in scores), reverse=True)
        best, total = -math.inf, 0.0
        for rank, one in enumerate(above, 1):
            # The chance of a sum of several segments, each of which could have been any of them.
            total += one
            best = max(best, total - math.log(max(total, 1.0)) * (rank - 1) + math.lgamma(rank + 1) + math.lgamma(rank))
            if one < 0:
                break
        return best

    def judge(self, text: str | None, known: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
        """(evidence of the text, its passages that chance does not explain)."""
        words, found = self.segments(text or "", known)
        if not found:
            return -math.inf, []
        passages = [part for part in found if self.decay * part[2] - math.log(words) >= self.cut]
        return self.evidence(words, (score for _, _, score in found)), passages


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of each slice every form of a word stands."""
    for batch in text_slices(batches, most=1 << 23):
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update({form for word in set(_WORD.findall(text.lower())) for form in _forms(word)})
        words = list(counts[0] | counts[1])
        columns = [pa.array([count[word] for word in words], pa.int64()) for count in counts]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *columns], ["word", "n_other", "n_toxic"])


def _decay(chance: np.ndarray, scores: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 for a word of ordinary text."""
    low, high = 0.0, 64.0
    for _ in range(60):
        middle = (low + high) / 2
        expected = (chance * np.expm1(np.minimum(middle * (scores - COST), 700))).sum()
        expected += (1 - chance.sum()) * math.expm1(-middle * COST)
        low, high = (middle, high) if expected < 0 else (low, middle)
    return low


def _best_cut(levels: list[tuple[float, int, int]]) -> float:
    """The evidence from which on texts are called toxic, with the fewest wrong calls.

    ``levels``: (evidence, toxic texts, other texts).
    """
    levels = sorted(levels, reverse=True)
    right, best, cut = 0, 0, math.inf
    for i, (level, toxic, other) in enumerate(levels):
        right += toxic - other
        if right > best:
            below = levels[i + 1][0] if i + 1 < len(levels) else level - 1
            best, cut = right, (level + max(below, level - 1)) / 2
    return cut


def _labelled_texts(docs: DataFrame, labels: DataFrame, most_texts: int) -> DataFrame:
    """Distinct (text, toxic) of a sample of about ``most_texts`` labelled rows, chosen by a hash of the id."""
    labels = labels.filter("doc_id is not null and toxic in (0, 1)")
    share = most_texts / max(most_texts, labels.count())
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # The sample is bounded, so the texts of all documents stay where they are.
    texts = docs.join(F.broadcast(sample), "doc_id").filter("text is not null")
    key = F.xxhash64("text", "toxic").alias("key")
    return saved(texts.groupBy(key).agg(F.first("text").alias("text"), F.first("toxic").cast("int").alias("toxic")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 20_000, most_words: int = 20_000) -> ToxicityModel:
    """Learn word scores and the cut from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1).

    The model is fitted on a sample of about ``most_texts`` labelled rows; reruns agree.
    Equal texts with equal labels count once. The model keeps at most ``most_words``
    forms, those with the highest scores. Rows with a null id, text or label are left
    out. Without toxic or without other rows, the model finds nothing.
    """
    texts = _labelled_texts(docs, labels, most_texts)
    sizes = texts.agg(F.count_if(F.col("toxic") == 0).alias("o"), F.count_if(F.col("toxic") == 1).alias("t")).first()
    if not sizes["o"] or not sizes["t"]:
        return ToxicityModel({}, 1.0, math.inf)
    counted = texts.mapInArrow(_count_words, "word string, n_other long, n_toxic long")
    words = counted.groupBy("word").agg(F.sum("n_other").alias("o"), F.sum("n_toxic").alias("t"))
    ordinary = words.filter(~F.col("word").endswith("-")).agg(F.sum("o")).first()[0]
    prior = {side: PRIOR_TEXTS * sizes[side] / (sizes["o"] + sizes["t"]) for side in "ot"}

    def log_odds(side: str):
        return F.log((F.col(side) + prior[side]) / (sizes[side] - F.col(side) + PRIOR_TEXTS))

    error = F.sqrt(1 / (F.col("t") + prior["t"]) + 1 / (F.col("o") + prior["o"]))
    scored = words.select(
        "word",
        (log_odds("t") - log_odds("o") - CAUTION * error).alias("score"),
        ((F.col("o") + 1) / (ordinary + 1)).alias("chance"),
    )
    rows = scored.filter(F.col("score") > COST).orderBy(F.desc("score"), "word").limit(most_words).collect()
    scores, chance = np.array([r["score"] for r in rows]), np.array([r["chance"] for r in rows])
    model = ToxicityModel({r["word"]: r["score"] for r in rows}, _decay(chance, scores) if rows else 1.0, 0.0)
    level = F.round(F.greatest("evidence", F.lit(-100.0)), 1)
    judged = _judged(texts, model).groupBy(level.alias("level")).agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o"))
    return ToxicityModel(model.scores, model.decay, _best_cut([(r["level"], r["t"], r["o"]) for r in judged.collect()]))


def _judged(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with ``evidence`` and ``toxic_passages``."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=1 << 23):
            known: dict[str, float] = {}
            judged = [model.judge(text, known) for text in batch.column("text").to_pylist()]
            evidence = pa.array([one for one, _ in judged], pa.float64())
            passages = [[{"start": s, "end": e, "score": x} for s, e, x in parts] for _, parts in judged]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            columns = [batch.column("row"), evidence, pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "evidence", "toxic_passages"])

    replaced = (text_column.lower(), "evidence", "toxic_passages", "toxicity")
    others = [c for c in docs.columns if c.lower() not in replaced]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others])
    packed = docs.select(row.alias("row"), F.col(f"`{text_column}`").cast("string").alias("text"))
    found = packed.mapInArrow(of, StructType([packed.schema["row"], *StructType.fromDDL(JUDGED)]))
    return found.select(*[F.col(f"row.`{c}`") for c in others], "evidence", "toxic_passages")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with ``toxicity`` and ``toxic_passages``.

    ``toxicity`` lies between 0 and 1 and is at least 0.5 where the evidence reaches
    the cut that parts the labelled texts best. ``toxic_passages`` are the segments that
    reach it on their own, as character positions (end exclusive) and score.

    A null or empty text, and one without any word that the model knows, has toxicity 0
    and no passage. Equal texts get equal results. A column of ``docs`` named like a
    result column, in any case, is replaced.
    """
    found = _judged(docs, model, text_column)
    score = 1 / (1 + F.exp(F.lit(model.cut) - F.col("evidence")))
    known = F.col("evidence") > F.lit(-math.inf)
    others = [F.col(f"`{c}`") for c in found.columns if c not in ("evidence", "toxic_passages")]
    return found.select(*others, F.when(known, score).otherwise(0.0).alias("toxicity"), "toxic_passages")
