"""Ready-made corpus queries over a folder of tables.

Each function takes a ``SparkSession`` and a folder with the Parquet tables
``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding), some also ``labels`` (doc_id, toxic), runs one operator of this package over the
whole table and returns its result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.llm.credentials import find_credentials, spans_text
from activity_lake.llm.html_text import extract_text
from activity_lake.llm.language_id import fit_languages, predict_languages
from activity_lake.llm.nearest_vectors import top_inner_products
from activity_lake.llm.piece_codec import encode_texts
from activity_lake.llm.quality_rules import apply_quality_rules
from activity_lake.llm.repeated_text import remove_repeats
from activity_lake.llm.similar_texts import link_similar_texts
from activity_lake.llm.source_mix import mix_sources
from activity_lake.llm.token_sections import count_section_tokens
from activity_lake.llm.toxicity import fit_toxicity, score_toxicity
from activity_lake.llm.word_runs import find_word_runs
from activity_lake.queries import table

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages = fit_languages(docs.filter(~held_out).select("text", "lang"))
    predicted = predict_languages(docs.select("doc_id", "text"), languages)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken)


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return link_similar_texts(table(spark, tables_dir, "documents"), words=4, percent=85)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary(PIECE_MODEL)).drop("text")


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, counted in the document's own encoding."""
    return count_section_tokens(table(spark, tables_dir, "documents"), vocabulary(TOKEN_RANKS))


def credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with a digest of the strong findings."""
    found = find_credentials(table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(spans_text(F.col("strong_spans")).cast("binary"), 256).alias("base_sha256")
    spans = spans_text(F.col("credential_spans")).alias("spans")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, spans)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector."""
    return top_inner_products(table(spark, tables_dir, "embeddings"), is_query="id % 20 = 0")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat an earlier passage, and a digest of the rest."""
    kept = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.col("repeats_n_bytes") - F.octet_length("repeats_kept")
    return kept.select(
        "doc_id",
        F.col("repeats_n_bytes").alias("n_bytes"),
        removed.cast("long").alias("n_removed"),
        F.size("repeats_spans").cast("long").alias("n_spans"),
        F.sha2("repeats_kept", 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted, "toxic_passages")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, how many runs of repeated words it has, the longest, and digests of runs and text left."""
    found = find_word_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("word_runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    longest = F.transform(F.array(longest), lambda r: F.struct(
        (-r["col2"]).alias("start"), r["length"].alias("length"), (-r["col3"]).alias("period")
    ))[0]
    lines = F.transform("word_runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("word_runs").cast("long").alias("n_runs"),
        "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
