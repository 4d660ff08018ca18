"""Remove passages that occur earlier in the corpus, byte for byte.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same document. Only
equal strings matter, not the order of all suffixes, so no suffix array is
built. Strings are parted into ever finer buckets, each round being a Spark
sort on 64-bit hashes of the bytes that a bucket shares:

1. Initial q-gram buckets. Every string elects one of its ``GRAM``-byte
   substrings, that with the smallest hash (the last of equals). Equal strings
   elect the same substring at the same place, so a document needs only its
   elected substrings, one for every 32 bytes or so, each with the run of
   strings that elected it.
2. Within a bucket, runs that agree in all bytes are repeats as a whole, except
   for the first. This settles copies and the inside of shared passages.
3. The first runs of a bucket that holds different runs, such as the edges of
   passages, are refined: runs are cut into aligned blocks of strings, bucketed
   by the bytes that all strings of the block share, and sorted on that. Blocks
   alone in their bucket hold no repeat and leave; the others go on with
   narrower blocks, down to single strings, in the buckets just made.

No step gathers a bucket in memory: a passage that every document holds is one
bucket with a row per document, a hundredth of all rows or less.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.llm.intermediate import saved
from activity_lake.llm.text_arrays import (
    BASE,
    BASE_INVERSE,
    BYTE_VALUES,
    mix,
    powers,
    text_slices,
    utf8_bytes,
)

LENGTH = 100
GRAM = 32

_KEY = "key struct<id: long, text: int>"
#: A run as it is shuffled. ``place`` holds the first string, and in its last two bytes how far
#: from there the last string and the elected substring are, both less than ``LENGTH``.
_RUN = "id long, text int, place long, gram long, whole long"

#: Strings per block in each round of the refinement.
BLOCKS = (16, 1)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each stretch of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def elected_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The elected substrings of a batch of texts, each with its run of strings.

    ``row`` is the text, ``first`` and ``last`` are the starts of the first and
    last string of the run within it, ``anchor`` the place of the elected
    substring; ``gram`` and ``whole`` are hashes of the substring and of all
    bytes that the run covers.
    """
    n = len(data)
    if n < length:
        empty = np.zeros(0, np.int64)
        return dict.fromkeys(("row", "first", "last", "anchor", "gram", "whole"), empty)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, n), out=sums[1:])
    back = powers(BASE_INVERSE, n)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * back[: n - GRAM + 1])
    place = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    minima = _window_minima((grams & ~low) | (low - place), length - GRAM + 1)
    elected = (low - (minima & low)).astype(np.int64)
    del minima, place
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(elected)]
    fits = np.arange(len(elected)) + length <= offsets[row + 1]
    starts = np.flatnonzero(fits)
    elected = elected[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (elected[1:] != elected[:-1]) | (row[starts[1:]] != row[starts[:-1]])
    head = np.flatnonzero(new)
    first = starts[head]
    last = starts[np.append(head[1:], len(starts)) - 1] if len(head) else first
    anchor = elected[head]
    shape = ((anchor - first) * length + last - first).astype(np.uint64)
    whole = mix((sums[last + length] - sums[first]) * back[first] + shape * np.uint64(BASE))
    begin = offsets[row[first]]
    return {
        "row": row[first],
        "first": first - begin,
        "last": last - begin,
        "anchor": anchor - begin,
        "gram": grams[anchor].view(np.int64),
        "whole": whole.view(np.int64),
    }


def _runs(texts: DataFrame) -> DataFrame:
    """The elected substrings of all ``texts`` (key, text), with their runs."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs = elected_runs(*utf8_bytes(batch.column("text")), LENGTH)
            key = batch.column("key").take(pa.array(runs["row"]))
            first = runs["first"]
            place = first << 16 | (runs["last"] - first) << 8 | (runs["anchor"] - first)
            numbers = [pa.array(values) for values in (place, runs["gram"], runs["whole"])]
            yield pa.RecordBatch.from_arrays([*key.flatten(), *numbers], ["id", "text", "place", "gram", "whole"])

    return texts.mapInArrow(of, _RUN)


def _sorted_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of buckets that hold several, each marked as a repeat or not.

    Takes runs sorted by bucket, bytes and place. Runs alone in their bucket
    leave. Two rows are kept between batches: the last one, and the last first
    run, which waits until it is known whether other bytes follow in its bucket.
    """
    last, waiting = None, None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        old = int(last is not None)
        gram, whole, place, text = (rows.column(c).to_numpy() for c in ("gram", "whole", "place", "text"))
        number = pc.fill_null(rows.column("id"), -(1 << 63)).to_numpy()
        in_bucket = np.zeros(len(gram), bool)
        in_bucket[1:] = gram[1:] == gram[:-1]
        repeat = in_bucket.copy()
        repeat[1:] &= whole[1:] == whole[:-1]
        again = repeat.copy()  # the same place once more: a repeated row of the table
        again[1:] &= (number[1:] == number[:-1]) & (text[1:] == text[:-1]) & (place[1:] == place[:-1])
        heads = np.flatnonzero(~repeat[old:]) + old
        if len(heads) and waiting is not None:
            if waiting[1] or in_bucket[heads[0]]:
                yield _marked(waiting[0], np.zeros(1, bool))
            waiting = None
        mixed = np.zeros(len(gram), bool)
        mixed[heads] = in_bucket[heads]
        mixed[heads[:-1]] |= in_bucket[heads[1:]]
        if len(heads):
            waiting = (rows.slice(heads[-1], 1), bool(in_bucket[heads[-1]]))
            mixed[heads[-1]] = False
        keep = (mixed | repeat) & ~again
        keep[:old] = False
        yield _marked(rows.filter(pa.array(keep)), repeat[keep])
        last = rows.slice(len(gram) - 1, 1).to_batches()[0]
    if waiting is not None and waiting[1]:
        yield _marked(waiting[0], np.zeros(1, bool))


def _marked(rows: pa.Table, repeat: np.ndarray) -> pa.RecordBatch:
    number, text = (rows.column(name).combine_chunks() for name in ("id", "text"))
    place = rows.column("place").to_numpy()
    first = place >> 16
    columns = [first, first + (place >> 8 & 255), first + (place & 255), repeat]
    return pa.RecordBatch.from_arrays(
        [pa.StructArray.from_arrays([number, text], ["id", "text"]), *map(pa.array, columns)],
        ["key", "first", "last", "anchor", "repeat"],
    )


def _refined(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Spans (key, start, end) of repeated strings among ``runs`` of different bytes."""
    width = BLOCKS[0]
    # Blocks are aligned on the elected substring, which equal strings share.
    low = F.floor((F.col("anchor") - F.col("last")) / width)
    high = F.floor((F.col("anchor") - F.col("first")) / width)
    blocks = (
        runs.join(texts.withColumn("bytes", F.col("text").cast("binary")).drop("text"), "key")
        .withColumn("block", F.explode(F.sequence(low, high)))
        .withColumn("stop", F.col("anchor") - F.col("block") * width + 1)
        .withColumn("start", F.col("stop") - width)
        .withColumn("from", F.greatest("start", "first"))
        .withColumn("to", F.least("stop", F.col("last") + 1))
        .withColumn("bytes", _cut("bytes", F.col("from"), F.col("to") + (LENGTH - 1)))
        .select("key", "start", "stop", "from", "to", "bytes")
    )
    for narrower in BLOCKS[1:]:
        shared = _cut("bytes", F.col("stop") - 1 - F.col("from"), F.col("start") + LENGTH - F.col("from"))
        bucket = Window.partitionBy("bucket")
        steps = F.sequence(F.col("start"), F.col("stop") - 1, F.lit(narrower))
        blocks = (
            blocks.withColumn("bucket", F.xxhash64(shared))
            .withColumn("place", F.struct("key", "start"))
            .withColumn("alone", F.min("place").over(bucket) == F.max("place").over(bucket))
            .filter(~F.col("alone"))
            .withColumn("start", F.explode(steps))
            .withColumn("stop", F.col("start") + narrower)
            .withColumn("begin", F.greatest("start", "from"))
            .withColumn("to", F.least("stop", "to"))
            .filter(F.col("begin") < F.col("to"))
            .withColumn(
                "bytes",
                _cut("bytes", F.col("begin") - F.col("from"), F.col("to") + LENGTH - 1 - F.col("from")),
            )
            .select("key", "start", "stop", F.col("begin").alias("from"), "to", "bytes")
        )
    place = F.struct("key", "start")
    earlier = Window.partitionBy("string").orderBy("key", "start")
    # Saved, so that the shuffled texts and bytes do not stay until the end.
    return (
        saved(blocks.select("key", "start", F.xxhash64("bytes").alias("string")))
        .withColumn("repeat", place > F.first(place).over(earlier))
        .filter("repeat")
        .select("key", "start", (F.col("start") + LENGTH).alias("end"))
    )


def _cut(column: str, start: Column, end: Column) -> Column:
    return F.substring(F.col(column), (start + 1).cast("int"), (end - start).cast("int"))


def _merged(spans: DataFrame) -> DataFrame:
    """One row per key with its overlapping and touching spans merged, in order."""
    order = Window.partitionBy("key").orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        spans.withColumn("reached", F.max("end").over(before))
        .withColumn("new", F.when(F.col("start") <= F.col("reached"), 0).otherwise(1))
        .withColumn("run", F.sum("new").over(order))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = utf8_bytes(batch.column("text"))
        kept = []
        for row, spans in enumerate(batch.column("spans").to_pylist()):
            text = data[offsets[row] : offsets[row + 1]]
            at, parts = 0, []
            for span in spans or ():
                parts.append(text[at : span["start"]].tobytes())
                at = span["end"]
            kept.append(b"".join([*parts, text[at:].tobytes()]))
        columns = [batch.column("row"), pa.array(np.diff(offsets)), batch.column("spans")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(kept, pa.binary())], ["row", "n_bytes", "spans", "kept"]
        )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with the bytes left after removing earlier passages.

    Adds ``repeats_n_bytes`` (bytes of the text), ``repeats_spans`` (array of
    removed byte runs, start and exclusive end) and ``repeats_kept`` (binary,
    the remaining bytes).

    A null text counts as empty. A null id comes before all others. Rows that
    repeat an id and its text are one document and get the same result, rather
    than removing each other; rows that share only the id count as separate
    documents. Columns keep their names, whatever they are; an empty table gives
    an empty result.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    number = F.col(f"`{id_column}`").cast("long")
    key = F.struct(number.alias("id"), F.hash(text).alias("text"))
    texts = docs.select(key.alias("key"), text.alias("text"))
    long_enough = texts.filter(F.octet_length("text") >= LENGTH)

    runs = saved(
        _runs(long_enough)
        .repartition("gram")
        .sortWithinPartitions("gram", "whole", "id", "text", "place")
        .mapInArrow(_sorted_buckets, f"{_KEY}, first long, last long, anchor long, repeat boolean")
    )
    whole = runs.filter("repeat").select(
        "key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")
    )
    spans = saved(_merged(whole.unionByName(_refined(runs.filter("not repeat"), long_enough))))

    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    result = (
        docs.select(key.alias("key"), row.alias("row"), text.alias("text"))
        .join(spans.withColumnRenamed("key", "of"), F.col("key").eqNullSafe(F.col("of")), "left")
        .select("row", "text", "spans")
    )
    span = "array<struct<start: long, end: long>>"
    schema = f"row {result.schema['row'].dataType.simpleString()}, n_bytes long, spans {span}, kept binary"
    return result.mapInArrow(_without, schema).select(
        "row.*",
        F.col("n_bytes").alias("repeats_n_bytes"),
        F.coalesce("spans", F.array().cast(span)).alias("repeats_spans"),
        F.col("kept").alias("repeats_kept"),
    )
