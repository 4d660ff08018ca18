"""Join texts whose word n-gram sets have a high Jaccard similarity, exactly.

The n-grams of a text are hashed into groups; the counts per group make the text
a point. Two texts share at most the sum, over groups, of the smaller count, so
an R-tree over the points finds, with the same bound on its boxes, every text
that may still reach the threshold. Only those pairs are compared in full.

One tree over a corpus would not fit a task, so texts first part into families
that lose no pair. If two sets differ in at most ``d`` n-grams and are cut into
more than ``d`` hash ranges, one range has the same content in both. Texts are
shuffled on the content of each range and meet the first text that shares it:
its family. Texts with equal sets are one point from the start.

A family of many texts is dealt out over several trees, each with the family's
first text, which ties their groups together. Texts that did not join it are
then compared with the whole family, one pair of blocks of texts at a time, so
that no task holds more than two blocks.

Many texts share a range by chance, the more the larger the corpus. So trees are
first filled with sketches of a few dozen bytes, and a text is only sent to those
trees in which the sketch of another one is close enough for a link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.components import connected_components
from activity_lake.llm.intermediate import saved, saved_for_now
from activity_lake.llm.membership import with_listed, without_listed
from activity_lake.llm.text_arrays import BASE, BYTE_VALUES, mix, powers, text_slices, utf8_bytes

#: Counts per point of the tree, and texts per tree or block.
GROUPS = 32
TREE_TEXTS = 1000


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct n-gram hashes of each text, offsets of the texts).

    A-Z count as a-z. A text with fewer words has its word sequence as its only
    n-gram, and none without words.
    """
    data, offsets = utf8_bytes(texts)
    upper = (data >= 65) & (data <= 90)
    data = data + (upper * 32).astype(np.uint8)
    letter = (data != 32) & ((data < 9) | (data > 13))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    begins = letter.copy()
    begins[1:] &= ~letter[:-1] | (row[1:] != row[:-1])
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    at = np.arange(len(data))
    place = at - np.maximum.accumulate(np.where(begins, at, 0))
    values = np.where(letter, BYTE_VALUES[data], np.uint64(0)) * powers(BASE, int(place.max()) + 1)[place]
    hashes = mix(np.add.reduceat(values, starts))
    of = row[starts]
    first = np.searchsorted(of, np.arange(len(offsets)))
    n_words = np.diff(first)
    grams = np.full(len(hashes), words, np.uint64)
    for step in range(words):
        # Words past the end of a short text count as nothing.
        inside = np.arange(len(hashes)) + step < first[of + 1]
        after = np.where(inside, np.roll(hashes, -step), np.uint64(0))
        grams = grams * np.uint64(BASE) + after
    grams = mix(grams)
    place = np.arange(len(hashes)) - first[of]
    use = place < np.maximum(n_words - words + 1, 1)[of]
    grams, of = grams[use], of[use]
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    grams, of = grams[new], of[new]
    return grams, np.searchsorted(of, np.arange(len(offsets)))


def parity_sketches(grams: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each set bits that tell whether an odd number of its n-grams falls on them.

    Two sets differ in at least as many n-grams as their sketches in bits. A sketch
    has one to two bits for each n-gram, in a power of two, and 64 at least.
    """
    sizes = np.diff(offsets)
    widths = 64 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    ends = np.append(0, np.cumsum(widths))
    place = (grams & np.repeat(widths - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(np.repeat(ends[:-1], sizes) + place, minlength=ends[-1]) & 1
    data = np.packbits(odd.astype(bool), bitorder="little")
    buffers = [None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def close_in_tree(
    trees: np.ndarray, asked: np.ndarray, sizes: np.ndarray, sketches: pa.Array, percent: int
) -> np.ndarray:
    """Whether each text may link to another one that it is compared with in its tree.

    Texts are sorted by tree. Sketches of two widths are compared at the smaller one,
    to which the other is folded; sets that differ more in size do not link.
    """
    close = np.zeros(len(trees), bool)
    if not len(trees):
        return close
    heads = np.flatnonzero(np.append(True, trees[1:] != trees[:-1]))
    all_asked = np.repeat(np.logical_and.reduceat(asked, heads), np.diff(np.append(heads, len(trees))))
    widths = pc.binary_length(sketches).to_numpy()
    for width in np.unique(widths):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        bits = np.zeros((len(rows), width // 8), np.uint64)
        for folds in (1, 2):
            of = widths[rows] == folds * width
            if of.any():
                data = np.frombuffer(b"".join(sketches.take(pa.array(rows[of])).to_pylist()), np.uint64)
                bits[of] = np.bitwise_xor.reduce(data.reshape(-1, folds, width // 8), axis=1)
        # Every text meets the next one of its tree, then the one after that, and so on.
        first, step = np.arange(len(rows) - 1), 1
        while len(first := first[trees[rows[first]] == trees[rows[first + step]]]):
            a, b = rows[first], rows[first + step]
            differ = np.bitwise_count(bits[first] ^ bits[first + step]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (sizes[a] + sizes[b])
            near &= (np.minimum(widths[a], widths[b]) == width) & (all_asked[a] | (asked[a] != asked[b]))
            close[a[near]] = close[b[near]] = True
            step += 1
            first = first[first + step < len(rows)]
    return close


@lru_cache(maxsize=8)
def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(smallest set size of each band, hash ranges it uses, most differences).

    Both texts of a pair must be cut alike, so ranges depend on a band of sizes.
    There are a few more ranges than differences, so that enough hold n-grams.
    """
    lows, ranges, most = [1], [1], [0]
    size = 1
    while size < 1 << 40:
        upper = max(size + 1, size * 3 // 2)
        d = (100 - percent) * 2 * (upper - 1) // (100 + percent)
        if d == 0:
            size += 1
            continue
        count, smallest = d + 1, max(1, size * percent // 100)
        while count < 4 * (d + 1):
            empty = (1 - 1 / count) ** smallest
            spread = count * (count - 1) * max(0.0, 1 - 2 / count) ** smallest + count * empty
            spread = max(0.0, spread - (count * empty) ** 2) ** 0.5
            if count * (1 - empty) - 4 * spread >= d + 1:
                break
            count += 1 + count // 50
        lows.append(size)
        ranges.append(count)
        most.append(d)
        size = upper
    return np.array(lows), np.array(ranges), np.array(most)


def range_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the content of hash ranges of one sorted set, per band it can pair in.

    With at most ``d`` differences to any partner, the first ``d + 1`` ranges that hold
    anything will do: before the first equal one of these, a partner too has only
    ranges that differ, so it is among its first as well.
    """
    lows, ranges, most = size_bands(percent)
    n = len(grams)
    own = int(np.searchsorted(lows, n, "right")) - 1
    keys = []
    for band in (own, own + 1):
        if most[band] == 0 or (band > own and 100 * n < percent * lows[band]):
            continue
        partner = min(int(lows[band + 1]) - 1, 100 * n // percent)
        differences = (100 - percent) * (n + partner) // (100 + percent)
        count = int(ranges[band])
        part = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        head = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        content = np.add.reduceat(mix(grams ^ np.uint64(BASE)), head)
        used = part[head]
        if len(head) > differences:
            used, content = used[: differences + 1], content[: differences + 1]
        else:
            # So few ranges hold anything that the equal one may be empty.
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), used)
            used = np.append(used, empty)
            content = np.append(content, np.zeros(len(empty), np.uint64))
        keys.append(mix(content + mix(used + np.uint64(band << 40))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


class CountTree:
    """Packed R-tree over group counts, searched by how much a set can share."""

    LEAF = 16

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        # Neighbours in size, then in their counts, share leaves.
        self.order = np.lexsort((*counts.T[:4], sizes))
        self.levels = []
        upper, low = counts[self.order], sizes[self.order]
        self.levels.append((upper, low))
        while len(upper) > self.LEAF:
            heads = np.arange(0, len(upper), self.LEAF)
            upper, low = np.maximum.reduceat(upper, heads), np.minimum.reduceat(low, heads)
            self.levels.append((upper, low))

    def search(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Texts that may share enough with a set of ``size`` n-grams and these ``counts``."""
        at = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            upper, low = self.levels[level]
            shared = np.minimum(upper[at], counts).sum(axis=1)
            at = at[(100 + percent) * shared >= percent * (size + low[at])]
            if level:
                at = (at[:, None] * self.LEAF + np.arange(self.LEAF)).ravel()
                at = at[at < len(self.levels[level - 1][0])]
        return self.order[at]


def groups_in_tree(texts: pa.Array, asked: np.ndarray, words: int, percent: int) -> np.ndarray:
    """For each text the first one linked to it, directly or through others.

    Texts that are ``asked`` are compared with those that are not, or with each
    other if all are. Pairs that are connected already are not compared again.
    """
    slices = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])])
    parts = [ngram_sets(part.column("text"), words) for part in slices]
    grams = np.concatenate([part for part, _ in parts])
    sizes = np.concatenate([np.diff(ends) for _, ends in parts])
    offsets = np.append(0, np.cumsum(sizes))
    row = np.repeat(np.arange(len(sizes)), sizes)
    group = (grams & np.uint64(GROUPS - 1)).astype(np.int64)
    counts = np.bincount(row * GROUPS + group, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
    held = np.flatnonzero(~asked | asked.all())
    tree = CountTree(counts[held], sizes[held])
    joined = np.arange(len(sizes))
    for one in np.flatnonzero(asked & (sizes > 0)):
        near = held[tree.search(counts[one], sizes[one], percent)]
        own = grams[offsets[one] : offsets[one + 1]]
        for other in near[joined[near] != joined[one]]:
            if joined[other] == joined[one] or (asked[other] and other < one):
                continue
            both = len(np.intersect1d(own, grams[offsets[other] : offsets[other + 1]], assume_unique=True))
            if 100 * both >= percent * (len(own) + sizes[other] - both):
                joined[joined == joined[other]] = joined[one]
    _, first, group = np.unique(joined, return_index=True, return_inverse=True)
    return first[group]


def _close_members(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``members`` that may link to another one of their tree, judged by ``sketches``."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _closed_batches(batches):
            trees, sizes = batch.column("tree").to_numpy(), batch.column("size").to_numpy()
            asked = batch.column("asked").to_numpy(zero_copy_only=False)
            close = close_in_tree(trees, asked, sizes, batch.column("sketch"), percent)
            yield batch.select(["tree", "id", "asked"]).filter(pa.array(close))

    rows = members.join(sketches, "id").select("tree", "id", "asked", "size", "sketch")
    by_tree = rows.repartition("tree").sortWithinPartitions("tree")
    return by_tree.mapInArrow(of, "tree long, id long, asked boolean").distinct()


def _tree_links(members: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a`` to ``b``, the smallest id of its group, within each ``tree`` of ``members``.

    ``members`` has the columns tree, id and asked, ``sketches`` id, size and sketch,
    ``texts`` id and text.
    """

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in _whole_trees(batches):
            ids = tree.column("id").to_numpy()
            asked = tree.column("asked").to_numpy(zero_copy_only=False)
            least = ids[groups_in_tree(tree.column("text"), asked, words, percent)]
            linked = least != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(least[linked])], ["a", "b"])

    close = saved(_close_members(members, sketches, percent))
    sent = close.join(with_listed(texts, "id", close).filter("listed").drop("listed"), "id")
    return sent.repartition("tree").sortWithinPartitions("tree", "id").mapInArrow(of, "a long, b long")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Trees (tree, id, asked) in which each text that is ``apart`` meets its whole family.

    ``members`` has the columns family, id and apart. The texts apart and the
    others are dealt into blocks, and a tree holds two blocks, or one that meets
    itself. Blocks of others do not meet, as their texts are connected.
    """
    count = {"apart_blocks": F.count_if("apart"), "other_blocks": F.count_if(~F.col("apart"))}
    blocks = saved(
        members.groupBy("family")
        .agg(*[F.ceil(texts / TREE_TEXTS).alias(name) for name, texts in count.items()])
        .filter("apart_blocks > 0")
    )
    draw = F.xxhash64("id")
    block = F.when(F.col("apart"), F.pmod(draw, F.col("apart_blocks"))).otherwise(
        F.col("apart_blocks") + F.pmod(draw, F.col("other_blocks"))
    )
    n_met = F.col("apart_blocks") + F.when(F.col("apart"), F.col("other_blocks")).otherwise(0)
    return (
        members.join(blocks, "family")
        .select("family", "id", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), n_met - 1)).alias("met"))
        .select(
            F.xxhash64("family", F.least("block", "met"), F.greatest("block", "met")).alias("tree"),
            "id",
            (F.col("block") <= F.col("met")).alias("asked"),
        )
    )


def _closed_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, which are sorted by tree, in batches that end where a tree ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            whole = pa.concat_batches([*held, batch])
            tree = whole.column("tree").to_numpy()
            last = int(np.searchsorted(tree, tree[-1]))
            yield whole.slice(0, last)
            held = [whole.slice(last)]
    yield from held


def _whole_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each tree in one batch, from batches sorted by tree."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tree = batch.column("tree").to_numpy()
        heads = np.flatnonzero(np.append(True, tree[1:] != tree[:-1])) if len(tree) else []
        for start, stop in zip(heads, [*heads[1:], len(tree)], strict=True):
            if held and held[0].column("tree")[0].as_py() != tree[start]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.concat_batches(held)


def link_similar_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts link when their sets of word n-grams share at least ``percent`` of
    their union. ``component_id`` is the smallest id reachable by links, the row's
    own if it has none. Null and blank texts link with nothing. Rows that share an
    id count as one document, whose links are pooled; rows with a null id have a
    null component. Other columns of ``docs`` are not read.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, offsets = ngram_sets(batch.column("text"), words)
            sets = [grams[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
            whole = [mix(s * np.uint64(BASE) + np.uint64(7)).sum().view(np.int64) for s in sets]
            keys = [range_keys(s, percent) if len(s) else s for s in sets]
            ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            flat = pa.array(np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64))
            columns = [batch.column("id"), pa.array(np.diff(offsets)), parity_sketches(grams, offsets)]
            columns += [pa.array(whole, pa.int64()), pa.ListArray.from_arrays(ends, flat)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "sketch", "whole", "keys"])

    texts = docs.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text")
    )
    keyed, remove_keyed = saved_for_now(
        texts.mapInArrow(describe, "id long, size long, sketch binary, whole long, keys array<long>")
    )
    sets = saved(keyed.select("id", "size", "sketch"))
    sketches = sets.filter("size > 0 and id is not null")
    points = keyed.filter("size > 0 and id is not null")

    # Texts with equal sets: all point to the first of them, which stands for them.
    # As the firsts are a table of their own, Spark can split the join of a very large group.
    alike = points.groupBy("size", "whole").agg(F.min("id").alias("first"), F.count("*").alias("texts"))
    firsts = saved(alike.filter("texts > 1").drop("texts"))
    equal = saved(
        points.select("id", "size", "whole")
        .join(firsts, ["size", "whole"])
        .filter("id <> first")
        .select(F.col("id").alias("a"), F.col("first").alias("b"), "size", "whole")
    )
    repeats = equal.select(F.col("a").alias("id"), "size", "whole")
    standing = without_listed(points, repeats, ["id", "size", "whole"])
    # The contents are shuffled once, for finding the first text of each and for joining it back.
    contents = standing.select("id", F.explode("keys").alias("key")).repartition("key")
    shared = contents.groupBy("key").agg(F.min("id").alias("family"), F.max("id").alias("last"))
    families = saved(
        contents.join(shared.filter("family <> last").drop("last").hint("shuffle_hash"), "key")
        .filter("family <> id")
        .select("family", "id")
        .distinct()
    )
    remove_keyed()
    # A table of its own, so that Spark can split the join of a very large family.
    trees = saved(families.groupBy("family").agg(F.ceil(F.count("*") / TREE_TEXTS).alias("trees")))
    tree = F.xxhash64("family", F.col("slot"))
    dealt = families.join(trees, "family").withColumn("slot", F.pmod(F.xxhash64("id"), F.col("trees")))
    heads = trees.select("family", F.col("family").alias("id"), "trees").withColumn(
        "slot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1))
    )
    members = dealt.select("family", "id", "trees", "slot").unionByName(heads.select("family", "id", "trees", "slot"))
    known = texts.filter("id is not null and text is not null")
    asked = members.select(tree.alias("tree"), "id", F.lit(True).alias("asked"))
    links = saved(_tree_links(asked, sketches, known, words, percent))

    # In families with several trees, texts apart from the first one meet all others.
    # The first text has the smallest id, so those that joined it point to it.
    joined = links.select(F.col("b").alias("family"), F.col("a").alias("id"), F.lit(False).alias("apart")).distinct()
    several = saved(
        dealt.filter("trees > 1")
        .select("family", "id")
        .join(joined, ["family", "id"], "left")
        .select("family", "id", F.coalesce("apart", F.lit(True)).alias("apart"))
    )
    more = _tree_links(_block_pairs(several), sketches, known, words, percent)

    parts = connected_components(links.unionByName(more).unionByName(equal.select("a", "b")))
    return sets.join(parts, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )
