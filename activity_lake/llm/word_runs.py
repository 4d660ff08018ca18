"""Passages that repeat themselves: runs of words with a period, as loops of a generator leave them.

Matching a text with itself, a run of period q is a stretch of matches on the
diagonal of lag q. The search is sparse: for windows of 1, 2, 4, ... words, each
word keeps one active diagonal, that of the nearest earlier occurrence of the
window that ends there. Where words in a row keep their diagonal, its match grows;
where it ends, a run is given out if it is long enough. A window at least as long
as the period cannot occur nearer than one period, so no run is missed, and only
windows that occur twice in a text are carried on to twice the length. The work
grows with n log n words, also for a text of one word only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from activity_lake.llm.text_arrays import text_slices

FOUND = "word_runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed_text string"


def find_runs(words: np.ndarray, text_of: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows (first word, length, period) of all runs of at least ``least`` words and ``times`` periods.

    ``words`` numbers the words of several texts in turn, ``text_of`` the text of each.
    """
    found = [np.zeros((0, 3), np.int64)]
    size = 1
    # Window that ends at each word, as a number; 0 where it occurs once in its text.
    windows = words.astype(np.int64) + 1
    ends = np.arange(len(words))
    while len(ends):
        order = np.argsort(windows[ends], kind="stable")
        at = ends[order]
        again = (windows[at[1:]] == windows[at[:-1]]) & (text_of[at[1:]] == text_of[at[:-1]])
        # The active diagonal of each word: how far back its window occurred last.
        lag = np.zeros(len(words) + 1, np.int64)
        lag[at[1:][again]] = (at[1:] - at[:-1])[again]
        change = np.flatnonzero(np.diff(lag, prepend=0))
        first, last = change, np.append(change[1:], len(words)) - 1
        period = lag[first]
        fits = (period > size // 2) & (period <= size)
        first, last, period = first[fits], last[fits], period[fits]
        start = first - period - size + 1
        length = last - start + 1
        long = length >= np.maximum(least, times * period)
        found.append(np.stack([start, length, period], axis=1)[long])

        twice = np.zeros(len(at), bool)
        twice[1:] |= again
        twice[:-1] |= again
        number = np.cumsum(np.append(True, ~again))
        windows = np.zeros(len(words), np.int64)
        windows[at[twice]] = number[twice]
        # Two windows in a row, both of which occur again, make one of twice the size.
        ends = np.flatnonzero(windows)
        ends = ends[ends >= size]
        ends = ends[(windows[ends - size] > 0) & (text_of[ends - size] == text_of[ends])]
        joined = np.zeros(len(words), np.int64)
        joined[ends] = windows[ends - size] * (len(words) + 1) + windows[ends]
        windows = joined
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _split(text: bytes | None) -> list[bytes]:
    """Words of a text; bytes are parted at ASCII white space only."""
    return text.split() if text else []


def _slice_runs(texts: pa.Array, least: int, times: int) -> tuple[pa.Array, list[bytes]]:
    """(runs, text without repeated periods) of each text."""
    split = [_split(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    counts = np.array([len(words) for words in split], np.int64)
    starts = np.concatenate([[0], np.cumsum(counts)])
    flat = pa.array([word for words in split for word in words], pa.large_binary())
    numbers = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    runs = find_runs(numbers, np.repeat(np.arange(len(split)), counts), least, times)
    # Words after the first period of a run, as a sum of starts and ends.
    depth = np.zeros(len(flat) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(depth) > 0
    bounds = np.searchsorted(runs[:, 0], starts)
    kept = []
    for words, start, stop, some in zip(split, starts[:-1], starts[1:], np.diff(bounds) > 0, strict=True):
        if some:
            words = [word for word, gone in zip(words, dropped[start:stop], strict=True) if not gone]
        kept.append(b" ".join(words))
    runs[:, 0] -= np.repeat(starts[:-1], np.diff(bounds))
    fields = [pa.array(runs[:, i]) for i in range(3)]
    structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs), kept


def find_word_runs(docs: DataFrame, text_column: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """Every row of ``docs`` with ``word_runs`` and, in place of its text, ``collapsed_text``.

    Words are what white space parts. A run is a stretch of ``least`` words or more that
    repeats its first ``period`` words at least ``times`` times (the last time
    perhaps in part), with no smaller period, and that no neighbouring word extends.
    ``word_runs`` holds start (word number from 0), length and period of each, by
    start, then period. ``collapsed_text`` has the words that are left, joined by single
    spaces, once every run keeps its first period only.

    A null or empty text has no runs and collapses to empty text. Rows are judged one
    by one, so repeated rows get equal results. A column of ``docs`` named like a
    result column, in any case, is replaced.
    """

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs, kept = _slice_runs(batch.column("text"), least, times)
            collapsed = pc.cast(pa.array(kept, pa.binary()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), runs, collapsed], ["row", "word_runs", "collapsed_text"])

    replaced = (text_column.lower(), "word_runs", "collapsed_text")
    others = [c for c in docs.columns if c.lower() not in replaced]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others])
    packed = docs.select(row.alias("row"), F.col(f"`{text_column}`").cast("string").alias("text"))
    found = packed.mapInArrow(of, StructType([packed.schema["row"], *StructType.fromDDL(FOUND)]))
    return found.select(*[F.col(f"row.`{c}`") for c in others], "word_runs", "collapsed_text")
