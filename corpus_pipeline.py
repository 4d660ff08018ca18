"""Prepare documents for training: filter, deduplicate, mask, mix and encode.

``STAGES`` names the steps in order. Each takes (spark, docs, tables folder) and
returns the documents that go on, with the columns they came with; the last one
adds piece ids. Documents without text end at the first stage; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.llm.credentials import mask_credentials
from activity_lake.llm.intermediate import saved
from activity_lake.llm.membership import without_listed
from activity_lake.llm.piece_codec import encode_texts
from activity_lake.llm.quality_rules import apply_quality_rules
from activity_lake.llm.queries import PIECE_MODEL, vocabulary
from activity_lake.llm.similar_texts import link_similar_texts
from activity_lake.llm.source_mix import mix_sources
from activity_lake.queries import table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs).filter("kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles.

    Documents are told apart by id and text, so a text is not lost because another
    one with the same id has a copy. Rows that repeat both stay together.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = link_similar_texts(keyed.select("_key", "text"), id_column="_key")
    others = saved(groups.filter("component_id <> _key").select("_key").distinct())
    return without_listed(keyed, others, ["_key"]).select(*docs.columns)


def masked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts masked and lengths renewed."""
    masked = mask_credentials(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them: not at all, or up to three times."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return mix_sources(docs).withColumn("copy", copies).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the piece ids of their texts."""
    return encode_texts(docs, vocabulary(PIECE_MODEL))


STAGES = [
    ("quality_rules", good_documents),
    ("similar_texts", distinct_documents),
    ("credentials", masked_documents),
    ("source_mix", mixed_documents),
    ("piece_encoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` table of a folder."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs
