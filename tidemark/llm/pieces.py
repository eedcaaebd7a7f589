"""SentencePiece encoding that says where each piece lies in the original text.

A SentencePiece model normalises text before it is cut into pieces: at each
position the longest prefix found in the model's compiled character map is
replaced.  ``Normaliser`` repeats that step and records, for every normalised
byte, the original byte it came from; so each piece, which is a run of
normalised bytes, is projected to a span of original bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tidemark.llm.units import WordIds, gather, text_runs

SPACE = "▁"
# Texts may hold ever new words, and every Python worker of an executor keeps its own.
KEPT_WORDS = 250_000
RUN_CHARS = 500_000


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 prefixes.

    The blob is the trie's size in bytes, its 32-bit units, and the
    replacements as texts that end with a zero byte.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.texts = blob[4 + size:]

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``data[at:]`` and its replacement."""
        if not self.units:
            return None

        def children(unit: int) -> int:
            return (unit >> 10) << ((unit >> 6) & 8)

        node, best = children(self.units[0]), None
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= children(unit)
            if unit >> 8 & 1:
                best = (i + 1 - at, self.units[node] & 0x7FFFFFFF)
        if best is None:
            return None
        return best[0], self.texts[best[1]:self.texts.index(b"\0", best[1])]


class Normaliser:
    """Normalised text with the original byte position of each of its bytes."""

    def __init__(self, spec: sentencepiece_model_pb2.NormalizerSpec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes (blanks stay blanks) and, one longer, where each comes from and the text ends."""
        data = text.encode()
        if not self.map.units and not self.trim and SPACE not in text:
            lead = int(self.prefix and bool(data))
            return b" " * lead + data, np.concatenate([np.zeros(lead, np.int64), np.arange(len(data) + 1)])
        out, origin, at = bytearray(), [], 0
        while at < len(data):
            width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
            size, new = self.map.longest_prefix(data, at) or (width, data[at:at + width])
            new = new.replace(SPACE.encode(), b" ")  # the model's own sign for a blank
            if self.trim and (not out or out[-1:] == b" "):
                new = new.lstrip(b" ")
            out += new
            origin += [at] * len(new)
            at += size
        end = len(data)
        while self.trim and out[-1:] == b" ":
            out.pop()
            end = origin.pop()
        if self.prefix and out:
            out, origin = b" " + out, [origin[0], *origin]
        return bytes(out), np.array([*origin, end], np.int64)


class PieceEncoder:
    """Ids and byte spans of whole texts, ids equal to the sentencepiece library's."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalise = Normaliser(proto.normalizer_spec)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        surfaces, self.plain = [], np.ones(len(proto.pieces), bool)
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                surfaces.append(bytes([int(p.piece[3:5], 16)]))
            else:
                surfaces.append(p.piece.replace(SPACE, " ").encode())
                self.plain[i] = p.type == kinds.NORMAL
        self.bytes = np.array([p.type == kinds.BYTE for p in proto.pieces])
        self.plain |= self.bytes
        self.widths = np.fromiter(map(len, surfaces), np.int64, len(surfaces))
        self.starts = np.cumsum(self.widths) - self.widths
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        normal = [p.piece for p in proto.pieces if p.type == kinds.NORMAL]
        spec, trainer = proto.normalizer_spec, proto.trainer_spec
        # Words can be encoded alone if no piece reaches over the start of a word or a line.
        self.by_word = (not spec.precompiled_charsmap and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
                        and trainer.model_type == trainer.BPE and trainer.byte_fallback
                        and not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in normal)
                        and not any(p.type == kinds.USER_DEFINED for p in proto.pieces))
        self.words = WordIds(self._encode_words, KEPT_WORDS)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A line starts without a blank: the piece of the blank that the library puts first is dropped.
        each = [ids[1:] if w[:1] == "\n" else ids for w, ids in zip(words, self.library.encode(words, num_threads=1))]
        lengths = np.fromiter(map(len, each), np.int64, len(each))
        return np.fromiter(chain.from_iterable(each), np.int32, int(lengths.sum())), lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words: list[str] = []
        counts, whole = np.zeros(len(texts), np.int64), {}
        for i, text in enumerate(texts):
            lines = text.replace("\n", " \n")
            if self.by_word and text and "  " not in lines and lines[0] != " " and lines[-1] != " " and SPACE not in text:
                own = lines.split(" ")
                counts[i] = len(own)
                words += own
            else:
                whole[i] = np.array(self.library.encode(text), np.int32)
        ids, lengths = self.words.look_up(words)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        stops = np.cumsum(counts)
        cuts = zip(ends[stops - counts].tolist(), ends[stops].tolist())
        return [whole.get(i, ids[a:b]) for i, (a, b) in enumerate(cuts)]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each piece in the original text's UTF-8 bytes."""
        normalised, origin = self.normalise(text)
        widths = self.widths[ids]
        if not self.plain[ids].all():
            # An unknown piece has no width of its own: the library names its text.
            pieces = self.library.encode(text, out_type="immutable_proto").pieces
            widths = np.array([len(p.piece.replace(SPACE, " ").encode()) for p in pieces], np.int64)
        ends = np.cumsum(widths)
        if len(ends) and ends[-1] != len(normalised):
            raise ValueError(f"pieces cover {ends[-1]} of {len(normalised)} normalised bytes")
        return origin[ends - widths], origin[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, as the library decodes them."""
        if self.by_word and self.plain[ids].all():
            data = gather(self.surfaces, self.starts[ids], self.widths[ids]).tobytes()
            lead = data[:1] == b" " and not self.bytes[ids[0]]
            try:
                return data[lead:].decode()
            except UnicodeDecodeError:
                pass  # ids that are no text: the library says how they read
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, which keeps its words between tasks."""
    return PieceEncoder(model)


Fields = dict[str, tuple[str, Callable[[PieceEncoder, str, np.ndarray, np.ndarray, np.ndarray], object]]]

PIECES: Fields = {
    "ids": ("array<int>", lambda encoder, text, ids, starts, ends: ids),
    "starts": ("array<bigint>", lambda encoder, text, ids, starts, ends: starts),
    "ends": ("array<bigint>", lambda encoder, text, ids, starts, ends: ends),
}


def encode_pieces(docs: DataFrame, key: str, text: str, model_file: str, fields: Fields = PIECES) -> DataFrame:
    """Encode every text; one row per row of ``docs``: the key and ``fields``.

    By default the fields are the ids and the byte span of each piece.  A field
    is a type and a function of (encoder, text, ids, starts, ends), so that a
    caller who needs only something derived from them never moves them between
    processes.  Missing texts count as empty and have no pieces.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model)
        for frame in frames:
            texts = frame["text"].tolist()
            for a, b in text_runs(texts, RUN_CHARS):
                found = [(t, ids, *encoder.spans(t, ids)) for t, ids in zip(texts[a:b], encoder.encode(texts[a:b]))]
                yield pd.DataFrame({"key": frame["key"][a:b].to_numpy()} |
                                   {name: [make(encoder, *x) for x in found] for name, (_, make) in fields.items()})

    kind = docs.schema[key].dataType.simpleString()
    schema = ", ".join([f"key {kind}", *(f"`{name}` {t}" for name, (t, _) in fields.items())])
    return (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
                .mapInPandas(encode, schema).withColumnRenamed("key", key))


def _decimal(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


DIGESTS: Fields = {
    "n_tokens": ("bigint", lambda encoder, text, ids, starts, ends: len(ids)),
    "ids_sha256": ("string", lambda encoder, text, ids, starts, ends: hashlib.sha256(_decimal(ids).encode()).hexdigest()),
    "decoded_sha256": ("string", lambda encoder, text, ids, starts, ends:
                       hashlib.sha256(encoder.decode(ids).encode()).hexdigest()),
    "covered_bytes": ("bigint", lambda encoder, text, ids, starts, ends: int((ends - starts).sum())),
}


def document_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's pieces and of the text decoded from them."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text", model_file, DIGESTS)
