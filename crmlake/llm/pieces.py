"""SentencePiece models run by the tokenizers library.

The model file is read as the protocol buffer it is, and its vocabulary,
scores, normaliser, space marker and byte fallback are rebuilt as a
``tokenizers.Tokenizer``. Batches are then encoded by that library's threads.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from crmlake.llm import textscan
from crmlake.llm.state import small_batches

MARK = "▁"
#: Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Field numbers and values of one protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        tag = varint()
        number, kind = tag >> 3, tag & 7
        if kind == 0:
            yield number, varint()
        elif kind == 2:
            size = varint()
            yield number, data[at : at + size]
            at += size
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            yield number, struct.unpack("<d" if kind == 1 else "<f", data[at : at + size])[0]
            at += size
        else:
            raise ValueError(f"unknown wire type {kind}: not a SentencePiece model")


@dataclass
class PieceModel:
    """What a model file says: pieces by id, and how text is prepared."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    types: list[int] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    escape_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append(piece[1].decode())
                model.scores.append(piece.get(2, 0.0))
                model.types.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.dummy_prefix = bool(rules.get(3, 1))
                model.squeeze_spaces = bool(rules.get(4, 1))
                model.escape_spaces = bool(rules.get(5, 1))
        if model.kind not in (UNIGRAM, BPE) or not model.pieces:
            raise ValueError("only unigram and BPE models can be rebuilt")
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that join to a piece, best score first, as BPE applies them."""
        score = {p: s for p, s, t in zip(self.pieces, self.scores, self.types) if t in (NORMAL, USER_DEFINED)}
        found = []
        for piece, own in score.items():
            found += [(-own, i, piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in score and piece[i:] in score]
        return [(left, right) for _, _, left, right in sorted(found)]

    def by_word(self) -> bool:
        """Whether no piece goes on past a space, so that words can be encoded one by one."""
        return not any(MARK in p.lstrip(MARK) for p in self.pieces)

    def plain(self) -> bool:
        """Whether text is only prefixed and its spaces marked before it is encoded."""
        return not self.charsmap and not self.squeeze_spaces and self.dummy_prefix and self.escape_spaces

    def tokenizer(self):
        """The same model as a ``tokenizers.Tokenizer``."""
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

        unknown = self.types.index(UNKNOWN)
        if self.kind == BPE:
            core = models.BPE({p: i for i, p in enumerate(self.pieces)}, self.merges(), unk_token=self.pieces[unknown],
                              fuse_unk=True, byte_fallback=self.byte_fallback, cache_capacity=10_000)
        else:
            core = models.Unigram(list(zip(self.pieces, self.scores)), unk_id=unknown, byte_fallback=self.byte_fallback)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(MARK if self.escape_spaces else " "))
        if self.escape_spaces:
            steps.append(normalizers.Replace(" ", MARK))
        tokenizer = Tokenizer(core)
        tokenizer.normalizer = normalizers.Sequence(steps)
        if self.by_word():
            tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*|[^{MARK}]+"), "isolated")
        tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
                                              + ([decoders.Strip(" ", 1, 0)] if self.dummy_prefix else []))
        return tokenizer


class Encoder:
    """Encodes Arrow columns of text; each distinct word of a block is encoded once."""

    BLOCK_BYTES = 2 << 20
    #: Distinct words remembered between blocks.
    REMEMBERED = 1_000_000
    #: Words whose encodings are held at once, each with more than its ids.
    AT_ONCE = 5_000

    def __init__(self, data: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        self.model = PieceModel.parse(data)
        self.tokenizer = self.model.tokenizer()
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.words = self.model.by_word() and self.model.plain()
        self.core = Tokenizer(self.tokenizer.model)  # for words that are already prepared
        spelled = [bytes([int(p[3:5], 16)]) if t == BYTE else p.replace(MARK, " ").encode() for p, t in zip(self.model.pieces, self.model.types)]
        self.spelled = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.spelled_sizes = np.array([len(x) for x in spelled], dtype=np.int64)
        self.spelled_starts = np.cumsum(self.spelled_sizes) - self.spelled_sizes
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.sizes, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.right = np.zeros(0, bool)
        self.ids = np.zeros(0, np.int32)

    def _compare(self, texts: list[str], ids: list[list[int]]) -> None:
        """Every new word (or text) is also encoded by the sentencepiece library."""
        if ids != self.original.encode(texts, num_threads=1):
            raise ValueError("the rebuilt tokenizer and the SentencePiece model disagree")

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode and remember new words, each with the space before it; hashes are in ascending order."""
        texts = [w.decode() for w in words]
        ids = []
        for at in range(0, len(texts), self.AT_ONCE):
            marked = [t.replace(" ", MARK) for t in texts[at : at + self.AT_ONCE]]
            ids += [e.ids for e in self.core.encode_batch_fast(marked, add_special_tokens=False)]
            whole = [i for i in range(at, len(ids)) if texts[i] != " "]  # a lone space ends a text
            self._compare([texts[i][1:] for i in whole], [ids[i] for i in whole])
        sizes = np.array([len(x) for x in ids], dtype=np.int64)
        flat = np.array([i for x in ids for i in x], dtype=np.int32)
        starts = np.cumsum(sizes) - sizes
        # Decoded, the ids must spell the word again, byte by byte.
        letters = self.spelled_sizes[flat]
        ends = np.cumsum(letters)
        spelled = self.spelled[np.arange(ends[-1]) + np.repeat(self.spelled_starts[flat] - (ends - letters), letters)]
        long = np.array([len(w) for w in words], dtype=np.int64)
        right = np.add.reduceat(letters, starts) == long
        if right.all():
            same = spelled == np.frombuffer(b"".join(words), dtype=np.uint8)
            right = np.logical_and.reduceat(same, np.cumsum(long) - long)
        else:
            spelled = spelled.tobytes()
            at = ends[starts + sizes - 1]
            right = np.array([spelled[e - n : e] == w for e, n, w in zip(at, np.add.reduceat(letters, starts), words)])
        to = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, to, hashes)
        self.sizes = np.insert(self.sizes, to, sizes)
        self.starts = np.insert(self.starts, to, starts + len(self.ids))
        self.right = np.insert(self.right, to, right)
        self.ids = np.concatenate([self.ids, flat])

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of texts: tokens per text, all ids in order, and whether each text is decoded to itself."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.words:
            for block in textscan.blocks(texts, self.BLOCK_BYTES):
                strings = texts.slice(block.first, len(block)).to_pylist()
                ids = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
                self._compare(strings, ids)
                back = self.decode(ids)
                yield np.array([len(x) for x in ids], dtype=np.int64), np.array([i for x in ids for i in x], dtype=np.int32), np.array([x == y for x, y in zip(strings, back)])
            return
        marked = pc.match_substring(texts, MARK).to_numpy(zero_copy_only=False)  # decoded to a space
        texts = pc.replace_substring(texts, MARK, " ")
        empty = pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, empty), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, empty))
        for block in textscan.blocks(texts, self.BLOCK_BYTES):
            space = block.data == 32
            first = space.copy()
            first[1:] &= ~space[:-1]
            first[block.starts[block.starts < len(space)]] = True
            starts = np.flatnonzero(first)
            ends = np.append(starts[1:], len(space))[: len(starts)]
            hashes = textscan.span_hash(textscan.prefix_hash(block.data), starts, ends)
            distinct, at, each = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) + len(distinct) > self.REMEMBERED:
                self.forget()
            new = ~np.isin(distinct, self.known, assume_unique=True)
            if new.any():
                data = block.data.tobytes()
                self._learn(distinct[new], [data[s:e] for s, e in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            place = np.searchsorted(self.known, distinct)[each]
            sizes = self.sizes[place]
            total = np.cumsum(sizes)
            flat = self.ids[np.arange(total[-1] if len(total) else 0) + np.repeat(self.starts[place] - (total - sizes), sizes)]
            owner = np.searchsorted(block.starts, starts, side="right") - 1
            count = np.bincount(owner, weights=sizes, minlength=len(block)).astype(np.int64)
            wrong = np.bincount(owner, weights=~self.right[place], minlength=len(block)) > 0
            yield count, flat, ~wrong & ~marked[block.first : block.first + len(block)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> Encoder:
    """One encoder per Python worker, kept between its tasks."""
    return Encoder(data)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file's bytes; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and whether they decode to that text.

    Returns the id column, ``n_tokens``, ``tokens`` and ``round_trip``. An empty
    or null text has no tokens and comes back as an empty one. Rows that repeat
    an id, or have none, are each encoded. ``round_trip`` is false for texts that
    hold the model's own space marker, which decodes to a space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in textscan.parts(batches):
            at = 0
            for count, ids, right in encoder(batch.column(1)):
                offsets = np.append(0, np.cumsum(count)).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(count)), pa.array(count), tokens, pa.array(right)], ["id", "n_tokens", "tokens", "round_trip"])
                at += len(count)
        encoder.forget()
        textscan.release()

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return small_batches(texts).mapInArrow(run, f"id {kind}, n_tokens long, tokens array<int>, round_trip boolean").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: bytes, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """The text of every row's token ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = _encoder(model).decode([x or [] for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["id", "text"])

    kind = encoded.select(id_col).schema[0].dataType.simpleString()
    rows = encoded.select(encoded[id_col].alias("id"), encoded[tokens_col].alias("tokens"))
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as the token ids of a SentencePiece model, ready for training."""
    return encode(spark.read.parquet(f"{root}/documents.parquet"), read_model())
