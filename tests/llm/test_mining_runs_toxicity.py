"""Hard negatives, word runs and toxic passages against brute force, on rows made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from activity_lake.llm import hard_negatives
from activity_lake.llm.hard_negatives import mine_hard_negatives
from activity_lake.llm.toxicity import COST, ToxicityModel, fit_toxicity, score_toxicity
from activity_lake.llm.word_runs import find_word_runs

VECTOR = "vec_id long, label int, embedding array<double>, rank int"


def _negatives(rows, k_positive, k_negative):
    """All scores of all pairs, ranked."""
    points = {}
    for number, label, vector, _ in rows:
        if None in (number, label, vector) or not vector or any(x is None or not np.isfinite(x) for x in vector):
            continue
        points[number] = min(points.get(number, (label, vector)), (label, vector))
    scaled = {i: (label, np.floor(256 * np.array(v))) for i, (label, v) in points.items()}
    out = set()
    for a in (i for i in scaled if i % 5 == 0):
        label, vector = scaled[a]
        scores = {i: int(vector @ v) for i, (_, v) in scaled.items() if i != a and len(v) == len(vector)}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if scaled[i][0] == label][:k_positive]:
            window = [i for i in order if scaled[i][0] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(window[:k_negative], 1)}
    return out


@pytest.mark.parametrize("small_blocks", [False, True])
def test_hard_negatives_are_those_of_all_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:
        for name, size in {"ANCHOR_BLOCK": 9, "CANDIDATE_BLOCK": 40, "ANCHORS_AT_ONCE": 4}.items():
            monkeypatch.setattr(hard_negatives, name, size)
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(4, 20))
    rows = [(i, int(dice.integers(3)), (centres[i % 4] + dice.normal(size=20) * 0.4).tolist(), 1) for i in range(200)]
    rows += [(200 + i, 1 + i % 2, rows[0][2], 1) for i in range(30)]  # equal vectors
    rows += [(300, 1, None, 1), (301, None, rows[1][2], 1), (None, 1, rows[1][2], 1), (305, 1, [float("nan")] * 20, 1),
             (310, 1, [], 1), (315, 1, [None] * 20, 1), (320, 1, [1.0, 2.0], 1), (321, 2, [1.0, 1.9], 1), (322, 1, [1.0, 2.0], 1),
             rows[5], rows[10], (15, 0, rows[3][2], 1)]
    table = spark.createDataFrame(rows, VECTOR).repartition(4)
    found = mine_hard_negatives(table, "id % 5 = 0", positives=3, negatives=4)
    assert {tuple(row) for row in found.collect()} == _negatives(rows, 3, 4)
    assert found.count() == len(_negatives(rows, 3, 4))
    assert mine_hard_negatives(table.limit(0), "id % 5 = 0").isEmpty()


def _runs(words):
    """Every maximal stretch of every period, smaller periods excluded."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [i >= period and words[i] == words[i - period] for i in range(len(words))] + [False]
        for i in range(period, len(words)):
            if same[i] and not same[i - 1]:
                end = same.index(False, i)
                part = words[i - period : end]
                smaller = any(part[p:] == part[:-p] for p in range(1, period))
                if len(part) >= max(6, 4 * period) and not smaller:
                    found.append((i - period, len(part), period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_word_runs_are_those_of_every_period(spark):
    dice = random.Random(7)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "b " * 5000, "  " * 7, "x y " * 8]
    for _ in range(150):
        words = []
        for _ in range(dice.randrange(6)):
            part = [dice.choice("abcdefgh"[: dice.choice([1, 2, 8])]) for _ in range(dice.randrange(1, 9))]
            words += (part * dice.randrange(1, 8))[dice.randrange(len(part)) :]
        texts.append(dice.choice([" ", "\n", " \t"]).join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as Word_Runs", "2 as `odd, name`")
    found = {row["doc_id"]: row for row in find_word_runs(rows.repartition(3)).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = _runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in found[number]["word_runs"]] == runs
        assert found[number]["collapsed_text"] == " ".join(word for i, word in enumerate(words) if i not in gone)
    assert find_word_runs(rows.limit(0)).isEmpty()


def _segments(scores):
    """Maximal segments by their definition: take the best stretch, then go on to both sides of it."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
               key=lambda part: (round(part[0], 6), part[1]), default=(0,))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    right = [(start + j, end + j, score) for start, end, score in _segments(scores[j:])]
    return [*_segments(scores[:i]), (i, j, best[0]), *right]


def test_segments_are_maximal():
    dice = random.Random(5)
    values = {"a": 0.37, "b": 1.13, "c": 2.41}
    model = ToxicityModel(values, 1.0, 0.0)
    for _ in range(300):
        words = [dice.choice(["a", "b", "c", *"zzzzzzzz"]) for _ in range(dice.randrange(30))]
        n, found = model.segments(" ".join(words), {})
        want = [(2 * i, 2 * j - 1, round(score, 6)) for i, j, score in _segments([values.get(w, 0) - COST for w in words])]
        assert n == len(words)
        assert [(start, end, round(score, 6)) for start, end, score in found] == want


def test_toxic_passages_are_found_in_new_texts(spark):
    dice = random.Random(9)
    plain = ["".join(dice.choices("abcdefgh", k=dice.randrange(2, 6))) for _ in range(300)]

    def text(toxic):
        words = dice.choices(plain, k=dice.randrange(20, 200))
        if toxic:  # "grobian" stands for a toxic stem, made up for the test
            place = dice.randrange(len(words))
            words[place:place] = ["Grobian" + dice.choice(plain), dice.choice(plain), "zupfel"]
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1200)]
    odd = [(-1, None, 1), (-2, "", 0), (-3, "grobianx", None), (-4, "...", 1), (-5, rows[0][1], 1)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    texts, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    model = fit_toxicity(texts, labels.filter("doc_id < 800"))
    found = {row["doc_id"]: row for row in score_toxicity(table.repartition(3), model).collect()}
    assert len(found) == len(rows) + len(odd)
    held_out = [row for row in rows if row[0] >= 800]
    assert sum((found[i]["toxicity"] >= 0.5) == bool(toxic) for i, _, toxic in held_out) >= 0.98 * len(held_out)
    for i, content, toxic in held_out:
        if toxic and found[i]["toxic_passages"]:
            assert any("robian" in content[p["start"] : p["end"]] or "zupfel" in content[p["start"] : p["end"]]
                       for p in found[i]["toxic_passages"])
    assert [found[i]["toxicity"] for i in (-1, -2, -4)] == [0.0] * 3
    assert found[-5]["toxicity"] == found[0]["toxicity"]
    nothing = fit_toxicity(texts, labels.filter("toxic = 0"))
    assert score_toxicity(table, nothing).where("toxicity > 0").isEmpty()
    assert score_toxicity(table.limit(0), model).isEmpty()
