"""Attribute the tokens of whole documents to their sections.

Counting tokens section by section gives other numbers than a model sees, as
tokens form across section borders. Each document is therefore encoded once, as a
whole; the spans of its tokens are joined with the spans of its sections, and a
token that crosses a border is allocated by a rule, so that section counts always
add up to the document's.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.text_arrays import text_slices, utf8_bytes

#: Splits text into words, numbers, other signs and white space before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Which section gets a token that crosses a border: that of its first byte, of
#: its last byte, or the one that holds most of its bytes (the first of equals).
RULES = ("first", "last", "most")


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """(encoder, bytes of each token) of a rank file's content."""
    lines = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in lines}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table, special_tokens={}), sizes


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens of each section; both tile the same text and end at ``*_ends``."""
    starts = np.append(0, token_ends[:-1])
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    section = last if rule == "last" else first
    if rule == "most":
        borders = np.append(0, section_ends)
        for token in np.flatnonzero(first != last):
            at = np.arange(first[token], last[token] + 1)
            held = np.minimum(borders[at + 1], token_ends[token]) - np.maximum(borders[at], starts[token])
            section[token] = at[held.argmax()]
    return np.bincount(section, minlength=len(section_ends))


def count_section_tokens(
    docs: DataFrame,
    ranks: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    rule: str = "first",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """A row per line of every text: id, ``section``, its byte span and ``n_tokens``.

    Sections are the lines of a text, each with its line break, numbered from 0.
    ``ranks`` is the content of a byte-pair rank file, ``rule`` one of ``RULES``. A
    null or empty text has one empty section without tokens. Repeated rows give
    repeated results. Other columns of ``docs`` are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks, pattern)
        for batch in text_slices(batches):
            data, offsets = utf8_bytes(batch.column("text"))
            ends, counts = [], []
            for text, start, stop in zip(batch.column("text").to_pylist(), offsets, offsets[1:], strict=False):
                lines = np.flatnonzero(data[start:stop] == 10) + 1
                if not len(lines) or lines[-1] != stop - start:
                    lines = np.append(lines, stop - start)
                tokens = encoding.encode_to_numpy(text or "", disallowed_special=())
                ends.append(lines)
                counts.append(allocate(np.cumsum(sizes[tokens]), lines, rule) if len(tokens) else lines * 0)
            n = np.array([len(x) for x in ends])
            row = np.repeat(np.arange(len(n)), n)
            section = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            end = np.concatenate(ends)
            start = np.where(section == 0, 0, np.roll(end, 1))
            columns = [batch.column("id").take(pa.array(row)), *map(pa.array, (section, start, end, np.concatenate(counts)))]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "section", "start", "end", "n_tokens"]
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(of, f"id {kind}, section long, start long, end long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
