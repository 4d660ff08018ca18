"""Encode and decode SentencePiece models with the tokenizers library.

The model file is a protobuf message. Its pieces, scores and normaliser settings
are read here and rebuilt as a ``tokenizers`` pipeline, which encodes whole
batches of texts in several threads: character map, white space rules, the
``▁`` marker, unigram scores or merges in score order, and byte fallback.

Texts in which single spaces part the words are encoded word by word, each
distinct word once. All others go through the pipeline as a whole. Whatever is
encoded, word or text, is verified against the SentencePiece library, which breaks
ties between equal merges by place; where the two differ, its ids are used.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from activity_lake.llm.text_arrays import text_slices, utf8_bytes

MARK = "▁"

#: Kinds of pieces in the model file.
UNKNOWN, CONTROL, UNUSED, BYTE = 2, 3, 5, 6
UNIGRAM, BPE = 1, 2

#: Encoded words that a worker keeps between batches.
KNOWN_WORDS = 300_000

#: Bytes of text encoded at a time, which bound the memory of a worker.
ENCODED_AT_ONCE = 1 << 20


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of each field of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at : at + size]
            at += size


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file holds of use for encoding."""

    pieces: tuple[tuple[str, float, int], ...]
    kind: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    single_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        pieces, trainer, rules = [], {}, {}
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                score = np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]
                pieces.append((piece[1].decode(), float(score), piece.get(3, 1)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                rules = dict(_fields(value))
        return cls(
            pieces=tuple(pieces),
            kind=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, 0)),
            character_map=rules.get(2, b""),
            dummy_prefix=bool(rules.get(3, 1)),
            single_spaces=bool(rules.get(4, 1)),
        )

    def _merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that make a piece, the best-scored piece first."""
        number = {text: i for i, (text, _, kind) in enumerate(self.pieces) if kind not in (CONTROL, UNKNOWN, BYTE)}
        merges = []
        for text in number:
            for cut in range(1, len(text)):
                if text[:cut] in number and text[cut:] in number:
                    left, right = text[:cut], text[cut:]
                    merges.append((-self.pieces[number[text]][1], number[left], number[right], left, right))
        return [merge[3:] for merge in sorted(merges)]

    @property
    def words_stand_alone(self) -> bool:
        """Whether no piece reaches over the start of a word."""
        return self.dummy_prefix and not any(MARK in text.lstrip(MARK) for text, _, _ in self.pieces)

    def tokenizer(self) -> Tokenizer:
        """The same encoding as a ``tokenizers`` pipeline."""
        unknown = next(i for i, piece in enumerate(self.pieces) if piece[2] == UNKNOWN)
        if self.kind == UNIGRAM:
            scores = [(text, score) for text, score, _ in self.pieces]
            model = models.Unigram(scores, unk_id=unknown, byte_fallback=self.byte_fallback)
        elif self.kind == BPE:
            ids = {text: i for i, (text, _, _) in enumerate(self.pieces)}
            model = models.BPE(
                ids, self._merges(), unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback
            )
        else:
            raise ValueError(f"no encoder for SentencePiece model type {self.kind}")
        tokenizer = Tokenizer(model)
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.single_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(MARK)] if self.dummy_prefix else []
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        strip = [decoders.Strip(" ", 1, 0)] if self.dummy_prefix else []
        steps = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip]
        tokenizer.decoder = decoders.Sequence(steps)
        return tokenizer


class PieceCodec:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, data: bytes, threads: int = 1):
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        model = PieceModel.parse(data)
        self.tokenizer, self.by_word = model.tokenizer(), model.words_stand_alone
        self.known: dict[str, bytes] = {}  # 32-bit ids
        self.original = SentencePieceProcessor(model_proto=data)
        spelled = [
            bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(MARK, " ").encode()
            for text, _, kind in model.pieces
        ]
        self.piece_sizes = np.array([len(x) for x in spelled])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """(piece ids of each text, whether decoding them gives the text back)."""
        plain = pc.invert(pc.match_substring_regex(texts, f"^$|^ |  | $|{MARK}")).to_numpy(zero_copy_only=False)
        plain = plain & self.by_word
        ids, sizes, equal = self._encode_words(texts.filter(pa.array(plain)))
        others = texts.filter(pa.array(~plain)).to_pylist()
        whole = [np.array(x, np.int32) for x in self._encode_whole(others)]
        all_sizes, all_equal = np.zeros(len(texts), np.int64), np.zeros(len(texts), bool)
        all_sizes[plain], all_sizes[~plain] = sizes, [len(x) for x in whole]
        all_equal[plain] = equal
        all_equal[~plain] = [a == b for a, b in zip(others, self.decode([x.tolist() for x in whole]), strict=True)]
        from_words = np.repeat(plain, all_sizes)
        flat = np.zeros(len(from_words), np.int32)
        flat[from_words] = ids
        flat[~from_words] = np.concatenate([np.zeros(0, np.int32), *whole])
        ends = pa.array(np.append(0, np.cumsum(all_sizes)), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(flat)), all_equal

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each text, whether it decodes to itself)."""
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, bool)
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct, place = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        new = [word for word in distinct if word not in self.known]
        self.known.update((word, array("i", ids).tobytes()) for word, ids in zip(new, self._encode_whole(new), strict=True))
        found = [self.known[word] for word in distinct]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        size = np.array([len(x) for x in found]) // 4
        start = np.cumsum(size) - size
        lengths = size[place]
        before = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(found), np.int32)
        ids = flat[np.repeat(start[place] - before, lengths) + np.arange(lengths.sum())]
        heads = np.cumsum(n_words := pc.list_value_length(words).to_numpy()) - n_words
        sizes = np.add.reduceat(lengths, heads)
        return ids, sizes, self._spell(ids, sizes, texts)

    def _spell(self, ids: np.ndarray, sizes: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Whether the pieces of each text, written out, are a space and the text."""
        data, offsets = utf8_bytes(texts)
        lengths = self.piece_sizes[ids]
        ends = np.cumsum(lengths)
        place = np.arange(ends[-1]) - np.repeat(ends - lengths - self.piece_starts[ids], lengths)
        written = self.piece_bytes[place]
        stops = ends[np.cumsum(sizes) - 1]
        starts = np.append(0, stops[:-1])
        equal = stops - starts == np.diff(offsets) + 1
        if equal.all():
            body = np.ones(len(written), bool)
            body[starts] = False
            differs = np.append(0, np.cumsum(written[body] != data))
            return equal & (differs[offsets[1:]] == differs[offsets[:-1]])
        return np.array(
            [
                same and bytes(written[a + 1 : b]) == bytes(data[c:d])
                for same, a, b, c, d in zip(equal, starts, stops, offsets, offsets[1:], strict=False)
            ]
        )

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        checked = self.original.encode(texts, num_threads=1) if texts else []
        return [own if own == other else other for own, other in zip(ids, checked, strict=True)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=4)
def _codec(model: bytes, threads: int) -> PieceCodec:
    return PieceCodec(model, threads)


def _threads(df: DataFrame) -> int:
    return int(df.sparkSession.sparkContext.getConf().get("spark.task.cpus", "1"))


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``piece_ids``, ``n_pieces`` and ``decoded_equal``.

    ``model`` is the content of a SentencePiece model file. ``decoded_equal`` tells
    whether decoding the ids gives the text back; normalisation may prevent that.
    A null text has null ids and counts as 0 pieces, an empty one has none. Each
    task uses as many threads as Spark gives it cores. A column of ``docs`` that
    has the name of a result column is replaced.
    """
    threads = _threads(docs)

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model, threads)
        for batch in text_slices(batches, most=ENCODED_AT_ONCE):
            ids, equal = codec.encode(pc.fill_null(batch.column("text"), ""))
            sizes = pc.list_value_length(ids).cast(pa.int64())
            ids = pc.if_else(batch.column("text").is_valid(), ids, pa.scalar(None, ids.type))
            columns = [batch.column("row"), ids, sizes, pa.array(equal)]
            yield pa.RecordBatch.from_arrays(columns, ["row", *results])

    results = ["piece_ids", "n_pieces", "decoded_equal"]
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    packed = docs.select(row.alias("row"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kind = packed.schema["row"].dataType.simpleString()
    encoded = packed.mapInArrow(of, f"row {kind}, piece_ids array<int>, n_pieces long, decoded_equal boolean")
    return encoded.select(*[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in results], *results)


def decode_pieces(rows: DataFrame, model: bytes, ids_column: str = "piece_ids") -> DataFrame:
    """Every row of ``rows`` with ``decoded``, the text of its piece ids; null stays null."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model, threads)
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            texts = codec.decode([x or [] for x in ids])
            decoded = [None if x is None else text for x, text in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(decoded, pa.string())], ["row", "decoded"])

    threads = _threads(rows)
    row = F.struct(*[F.col(f"`{name}`") for name in rows.columns])
    packed = rows.select(row.alias("row"), F.col(f"`{ids_column}`").cast("array<int>").alias("ids"))
    kind = packed.schema["row"].dataType.simpleString()
    decoded = packed.mapInArrow(of, f"row {kind}, decoded string")
    return decoded.select(*[F.col(f"row.`{c}`") for c in rows.columns if c.lower() != "decoded"], "decoded")
