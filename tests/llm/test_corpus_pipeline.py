"""The stages that prepare a corpus, on documents made up here."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(dice, words=120):
    vocabulary = [*["the", "of", "and"] * 15, *(f"word{i}" for i in range(400))]
    return " ".join(dice.choice(vocabulary) for _ in range(words))


def test_one_text_of_each_group_stays_whatever_its_id(spark):
    dice = random.Random(6)
    first, second, third = (_text(dice) for _ in range(3))
    rows = [(1, first), (2, second), (2, first), (None, third), (None, third + " more"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, text, "en", "s", 0) for i, text in rows], DOCS)
    kept = [row["text"] for row in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert kept.count(first) == 1 and kept.count(second) == 1
    assert sum((text or "").startswith(third) for text in kept) == 1
    assert len(kept) == 5


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_stages_filter_mask_and_encode_documents(spark, tmp_path):
    dice = random.Random(7)
    texts = [_text(dice) for _ in range(40)]
    # A credential made up for the test.
    texts[3] += " password: Tr0ub4dor-made-up-9"
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(texts)]
    rows += [(100, texts[0], "en", "s0", 1), (101, None, None, None, None), (102, "too short", "en", "s1", 9)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in result} <= set(range(41)) | {100}
    assert len({row["doc_id"] for row in result} & {0, 100}) <= 1
    assert not any("Tr0ub4dor" in row["text"] for row in result)
    assert len(result) > 20
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality_rules"
