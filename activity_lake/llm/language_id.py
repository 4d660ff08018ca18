"""Language identification with bit-sliced n-gram filters.

The profile of a language is the set of its most common n-grams. All profiles
share one Bloom filter whose slots are bitmasks of languages instead of single
bits: the masks at an n-gram's slots, combined with AND, name every language
whose profile holds it, so one look-up serves all languages. Per text and
language the n-grams found are counted, the hits that the filter reports by
chance (a share known exactly from its filled slots) are taken off, and the
language with most hits left wins.

N-grams are four bytes of the lower-cased text in which everything but letters
has become a single space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.llm.text_arrays import text_slices, utf8_bytes

UNKNOWN = "und"
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


def _letters(texts: pa.Array) -> pa.Array:
    """Lower-case letters with one space before, between and after words."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    texts = pc.replace_substring_regex(texts, r"[^\p{L}\p{M}]+", " ")
    edge = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(edge, pc.utf8_trim(texts, " "), edge, pa.scalar("", pa.large_string()))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(four-byte n-grams of all texts, text number of each)."""
    data, offsets = utf8_bytes(_letters(texts))
    if len(data) < 4:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:-3] == row[3:]
    return grams[inside].astype(np.uint64), row[:-3][inside]


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filter over the n-gram profiles of ``languages``.

    ``masks`` has a row per slot and a bit per language; ``chance`` is the share
    of unknown n-grams that the filter reports for each language.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, profiles: dict[str, np.ndarray], bits: int = 17) -> LanguageFilter:
        """``profiles``: the n-grams of each language, the commonest language first."""
        members = np.zeros((1 << bits, max(1, len(profiles))), bool)
        for column, grams in enumerate(profiles.values()):
            for slots in cls._slots(grams, bits):
                members[slots, column] = True
        return cls(tuple(profiles), np.packbits(members, axis=1), members.mean(axis=0) ** len(HASHES))

    @staticmethod
    def _slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
        return [(grams * np.uint64(h)) >> np.uint64(64 - bits) for h in HASHES]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """(language, score) of each text."""
        grams, row = _grams(texts)
        bits = len(self.masks).bit_length() - 1
        total = np.bincount(row, minlength=len(texts))
        hits = np.zeros((len(texts), len(self.chance)))
        slots = self._slots(grams, bits)
        for byte in range(self.masks.shape[1]):
            found = self.masks[slots[0], byte]
            for more in slots[1:]:
                found = found & self.masks[more, byte]
            counts = np.bincount(row * 256 + found, minlength=len(texts) * 256).reshape(-1, 256)
            holds = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
            columns = slice(8 * byte, min(8 * byte + 8, len(self.chance)))
            hits[:, columns] = (counts @ holds)[:, : hits[:, columns].shape[1]]
        real = np.clip((hits - self.chance * total[:, None]) / (1 - self.chance), 0, None)
        best = real.argmax(axis=1)
        score = np.clip(real[np.arange(len(best)), best] / np.maximum(total, 1), 0, 1)
        known = pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}").to_numpy(zero_copy_only=False)
        known = known & bool(self.languages)
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, known, strict=True)]
        return names, np.where(known, score, 0.0)


def fit_languages(
    labelled: DataFrame, texts_per_language: int = 2000, profile_size: int = 4000
) -> LanguageFilter:
    """Learn the filter from rows of ``text`` and ``lang``.

    N-grams are counted in a random sample of about ``texts_per_language`` texts
    of each language, chosen by a hash of the text, so reruns agree. Rows with a
    null text or language are left out. Without rows, the filter knows no
    language and calls every text ``und``.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageFilter.build({})
    order = sorted(sizes, key=lambda name: (-sizes[name], name))
    share = F.create_map(*[F.lit(x) for name in order for x in (name, texts_per_language / sizes[name])])
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, grams_of = pc.unique(batch.column("lang")), batch.column("lang")
            for name in names:
                grams, _ = _grams(batch.column("text").filter(pc.equal(grams_of, name)))
                grams, n = np.unique(grams, return_counts=True)
                lang = pa.array([name.as_py()] * len(grams), pa.string())
                columns = [lang, pa.array(grams.astype(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    commonest = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        sample.select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(commonest))
        .filter(F.col("rank") <= profile_size)
        .groupBy("lang")
        .agg(F.collect_list("gram").alias("grams"))
        .collect()
    )
    grams = {r.lang: np.array(r.grams, np.uint64) for r in rows}
    return LanguageFilter.build({name: grams.get(name, np.zeros(0, np.uint64)) for name in order})


def predict_languages(docs: DataFrame, languages: LanguageFilter, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score`` for its whole text.

    ``score`` is the share of the text's n-grams that the profile holds, chance
    hits taken off. A null text, or one without any letter, gives ``und`` and 0.
    Equal counts, and
    texts of a single letter, go to the language with more training rows. Equal texts get
    equal results. A column of ``docs`` that has the name of a result column is
    replaced.
    """

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, score = languages.predict(batch.column("text"))
            columns = [batch.column("row"), pa.array(names, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score"])

    others = [c for c in docs.columns if c != text_column and c.lower() not in ("lang_pred", "score")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(0).alias("_"))
    packed = docs.select(row.alias("row"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kind = packed.schema["row"].dataType.simpleString()
    found = packed.mapInArrow(of, f"row {kind}, lang_pred string, score double")
    return found.select(*[F.col(f"row.`{c}`") for c in others], "lang_pred", "score")
