"""Encode and decode texts with a SentencePiece model, through the tokenizers library.

The model file is a protocol buffer. It is read here field by field; its
pieces, scores, normaliser settings and byte pieces are rebuilt as a tokenizer
that encodes batches on several threads. Unigram and BPE models are supported.

Each batch is checked: texts decode back to what the model's normaliser made of
them, and the ids equal those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from covisit.llm import words as w

SPACE = "▁"
#: Field 3 (normaliser) with field 3 (add a leading space) set to false.
NO_PREFIX = b"\x1a\x02\x18\x00"
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of a protocol buffer message; messages and texts come as bytes."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        tag, at = varint(at)
        kind = tag & 7
        if kind == 0:
            value, at = varint(at)
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            value, at = message[at:at + size], at + size
        elif kind == 2:
            size, at = varint(at)
            value, at = message[at:at + size], at + size
        else:
            raise ValueError(f"unknown wire type {kind}")
        yield tag >> 3, value


@dataclass
class Model:
    """What encoding needs of a SentencePiece model file."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    bpe: bool = False
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    squeeze: bool = True


def parse_model(content: bytes) -> Model:
    model = Model()
    for number, value in fields(content):
        if number == 1:
            piece = dict(fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(fields(value))
            if trainer.get(3, 1) not in (1, 2):
                raise ValueError("only unigram and BPE models are supported")
            model.bpe, model.byte_fallback = trainer.get(3, 1) == 2, bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(fields(value))
            model.charsmap = rules.get(2, b"")
            model.add_prefix, model.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def _merges(ids: dict[str, int], pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best result first."""
    found = []
    for piece, score, kind in pieces:
        if kind == NORMAL:
            found += [(-score, ids[piece[:i]], ids[piece[i:]], piece[:i], piece[i:])
                      for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids]
    return [(a, b) for *_, a, b in sorted(found)]


def splits_at_spaces(model: Model) -> bool:
    """Whether words can be encoded one by one: no piece crosses into a following space,
    and the normaliser does no more than mark spaces."""
    return not (model.charsmap or model.squeeze or any(
        SPACE in piece.lstrip(SPACE) for piece, _, kind in model.pieces if kind == NORMAL))


def build_tokenizer(model: Model, add_prefix: bool | None = None) -> Tokenizer:
    """The model as a tokenizer; ``add_prefix`` replaces its own setting."""
    add_prefix = model.add_prefix if add_prefix is None else add_prefix
    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.bpe:
        core = models.BPE(ids, _merges(ids, model.pieces), unk_token=model.pieces[unknown][0],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if add_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if add_prefix else [])])
    return tokenizer


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Encoder:
    """Encodes Arrow columns of texts and checks the result against the ``sentencepiece`` library."""

    def __init__(self, content: bytes, remembered: int = 2_000_000):
        self.remembered = remembered
        self.model = parse_model(content)
        self.by_word = splits_at_spaces(self.model)
        self.tokenizer = build_tokenizer(self.model, False if self.by_word else None)
        # A message that is appended overrides: words bring their own leading space.
        self.peer = SentencePieceProcessor(model_proto=content + (NO_PREFIX if self.by_word else b""))
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """The ids of each text, and whether they equal the library's and, where the
        normaliser only marks spaces, decode to the text."""
        if not self.by_word:
            return self._texts(texts)
        if len(self.keys) > self.remembered:
            self._forget()
        return self._words(texts)

    def _texts(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        texts = [t or "" for t in texts.to_pylist()]
        ids = _ids(self.tokenizer, texts)
        same = [a == b for a, b in zip(ids, self.peer.encode(texts, num_threads=1))]
        return pa.array(ids, pa.list_(pa.int32())), np.array(same, bool)

    def _words(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Every distinct word, with the spaces before it, is encoded and checked once and remembered."""
        if self.model.add_prefix:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = w.flat(texts)
        space = data == 0x20
        new = space & ~np.concatenate([[False], space[:-1]]) if len(data) else space
        new[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(new)
        bounds = np.append(starts, len(data))
        keys, first, code = np.unique(w.segment_keys(data, starts, w.ALL_BYTES),
                                      return_index=True, return_inverse=True)
        unknown = first[~np.isin(keys, self.keys, assume_unique=True)]
        if len(unknown):
            body = data.tobytes()
            self._learn(keys[~np.isin(keys, self.keys, assume_unique=True)],
                        [body[a:b].decode() for a, b in zip(bounds[unknown].tolist(), bounds[unknown + 1].tolist())])
        word = np.searchsorted(self.keys, keys)[code]
        lengths = self.size[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.start[word] - ends[:-1], lengths)]
        of_text = np.searchsorted(starts, offsets)
        wrong = np.concatenate([[0], np.cumsum(~self.good[word])])[of_text]
        return pa.ListArray.from_arrays(ends[of_text].astype(np.int32), ids), np.diff(wrong) == 0

    def _forget(self) -> None:
        self.keys, self.ids = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.start, self.size, self.good = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids = _ids(self.tokenizer, words)
        again = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        peers = self.peer.encode(words, num_threads=1)
        good = [a == b and c == d.replace(SPACE, " ") for a, b, c, d in zip(ids, peers, again, words)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32, size.sum())])
        order = np.argsort(all_keys := np.concatenate([self.keys, keys]))
        self.keys = all_keys[order]
        self.start, self.size, self.good = (np.concatenate(x)[order] for x in (
            (self.start, start), (self.size, size), (self.good, np.array(good, bool))))


@lru_cache(maxsize=1)
def encoder(content: bytes) -> Encoder:
    """The Python worker's encoder, kept from task to task with the words that it knows."""
    return Encoder(content)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def encode_texts(docs: DataFrame, content: bytes, batch_bytes: int = 4 << 20) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``exact`` (all checks held) for every text.

    ``content`` is a SentencePiece model file's. Null and empty texts have no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, size=batch_bytes):
            ids, exact = encoder(content)(pc.fill_null(part["text"], ""))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], ids, pc.list_value_length(ids), pa.array(exact)],
                ["doc_id", "ids", "n_tokens", "exact"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_tokens int, exact boolean")


def decode_ids(encoded: DataFrame, content: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_tokenizer(parse_model(content))
        for part in batches:
            texts = tokenizer.decode_batch([x or [] for x in part["ids"].to_pylist()], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
