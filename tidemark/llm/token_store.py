"""Tokenize documents into compressed binary shards and read them back.

Documents are range-partitioned by key, so files hold them in ascending order.
Each file holds some millions of token ids as a Re-Pair grammar (see
``repair``), with the keys and token counts of its documents.

File layout, all little-endian: the magic ``TIDS0001``; seven unsigned 64-bit
counts (documents, distinct ids, rules, passes, sequence symbols, bytes per
symbol, ids in all); then document keys (signed 64-bit), tokens per document
(unsigned 64-bit), distinct ids, rule pairs, rule ends of each pass, expansion
lengths (all unsigned 32-bit) and the sequence.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.files import read_files, write_file
from tidemark.llm.repair import Decoder, Grammar
from tidemark.llm.repair import compress as build_grammar
from tidemark.llm.units import WordIds, gather, text_runs
from tidemark.session import run_dir

MAGIC = b"TIDS0001"
TOKENS_PER_FILE = 2_000_000

# Words of plain letters, with the marks that often follow them.
PLAIN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,!?;:|]*)$"
# Blank to str.split but not to a tokenizer's \s.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordTokenizer:
    """Ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    For tokenizers that drop white space, lower-case texts and mark word ends
    with a suffix.  Texts are cut at white space and each distinct word is
    encoded once.  Plain lower-case words need no normalising and are encoded
    many at a time; all others go through the unchanged tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.full, self.plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.full.encode_special_tokens = self.plain.encode_special_tokens = False
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.full.model.end_of_word_suffix
        vocabulary = self.full.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.words = WordIds(self._encode_words)

    def _encode_full(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.full.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    def _encode_plain(self, words: list[str], together: int = 500) -> tuple[np.ndarray, np.ndarray]:
        found = [np.zeros(0, np.int32)]
        for i in range(0, len(words), together):
            joined = self.plain.encode_batch_fast([" ".join(words[i:i + together])], add_special_tokens=False)[0]
            found.append(np.array(joined.ids, np.int32))
        ids = np.concatenate(found)
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = pc.extract_regex(pa.array(words, pa.large_string()), PLAIN)
        is_plain = parts.is_valid()
        stems, marks = (x.dictionary_encode() for x in parts.filter(is_plain).flatten())
        lower = pc.utf8_lower(stems.dictionary).dictionary_encode()
        plain = is_plain.to_numpy(zero_copy_only=False)
        others = list(compress(words, ~plain))
        stem_ids, stem_lengths = self._encode_plain(lower.dictionary.to_pylist())
        rest_ids, rest_lengths = self._encode_full([*marks.dictionary.to_pylist(), *others, ""])
        ids, lengths = np.concatenate([stem_ids, rest_ids]), np.concatenate([stem_lengths, rest_lengths])
        # Every word is two units: a stem and its marks, or a word of another kind and the empty text.
        units = np.full((len(words), 2), len(lengths) - 1)
        units[plain, 0] = lower.indices.to_numpy()[stems.indices.to_numpy()]
        units[plain, 1] = len(stem_lengths) + marks.indices.to_numpy()
        units[~plain, 0] = len(lengths) - 1 - len(others) + np.arange(len(others))
        starts = np.cumsum(lengths) - lengths
        return gather(ids, starts[units].ravel(), lengths[units].ravel()), lengths[units].sum(axis=1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and the number of ids of each text."""
        if any(map(SEPARATORS.search, texts)):
            # A text with separator characters is one word that only the full tokenizer reads.
            words = pa.array([[t] if SEPARATORS.search(t) else t.split() for t in texts], pa.large_list(pa.large_string()))
        else:
            words = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        counts = pc.list_value_length(words).to_numpy()
        ids, lengths = self.words.look_up(words.flatten())
        ends = np.concatenate([[0], np.cumsum(lengths)])
        stops = np.cumsum(counts)
        return ids, ends[stops] - ends[stops - counts]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, which keeps its words between tasks."""
    return WordTokenizer(definition)


def pack(keys: np.ndarray, tokens: np.ndarray, ids: np.ndarray) -> bytes:
    g = build_grammar(ids)
    kind = np.dtype("<u2" if len(g.alphabet) + len(g.pairs) <= 1 << 16 else "<u4")
    counts = [len(keys), len(g.alphabet), len(g.pairs), len(g.passes), len(g.sequence), kind.itemsize, len(ids)]
    arrays = [(counts, "<u8"), (keys, "<i8"), (tokens, "<u8"), (g.alphabet, "<u4"), (g.pairs, "<u4"), (g.passes, "<u4"),
              (g.lengths, "<u4"), (g.sequence, kind)]
    return MAGIC + b"".join(np.asarray(a).astype(t).tobytes() for a, t in arrays)


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray, Decoder]:
    """Document keys, tokens per document, and a decoder for any range of ids."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    docs, distinct, rules, passes, symbols, width, _ = np.frombuffer(content, "<u8", 7, 8).tolist()
    at, out = 64, []
    for n, kind in ((docs, "<i8"), (docs, "<u8"), (distinct, "<u4"), (2 * rules, "<u4"), (passes, "<u4"), (rules, "<u4"),
                    (symbols, f"<u{width}")):
        out.append(np.frombuffer(content, kind, n, at))
        at += out[-1].nbytes
    if at != len(content):
        raise ValueError(f"a token file of {len(content)} bytes should have {at}")
    keys, tokens, alphabet, pairs, ends, lengths, sequence = out
    return keys, tokens, Decoder(Grammar(alphabet, pairs.reshape(-1, 2), ends, lengths, sequence))


def write_tokens(docs: DataFrame, key: str, text: str, tokenizer_file: str, folder: str, end_id: int,
                 tokens_per_file: int = TOKENS_PER_FILE) -> DataFrame:
    """Write all documents as token files below ``folder``; returns the manifest.

    ``key`` is an integer column.  Missing texts count as empty; every document
    ends with ``end_id``.  The manifest has one row per file: name, part and
    piece (their order is the order of keys), documents, tokens and start, the
    number of tokens in all files before.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, part, piece = _tokenizer(definition), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> pd.DataFrame:
            keys, tokens, ids = (np.concatenate(x) for x in zip(*held))
            held.clear()
            name = write_file(folder, ".tids", pack(keys, tokens, ids))
            return pd.DataFrame({"name": [name], "part": [part], "piece": [piece], "documents": [len(keys)], "tokens": [len(ids)]})

        for frame in frames:
            texts = frame["text"].tolist()
            for a, b in text_runs(texts, chars=8_000_000):
                ids, tokens = tokenizer.encode(texts[a:b])
                ids = np.insert(ids, np.cumsum(tokens), end_id)
                held.append((frame["key"].to_numpy()[a:b], tokens + 1, ids))
                if sum(len(x[2]) for x in held) >= tokens_per_file:
                    yield flush()
                    piece += 1
        if held:
            yield flush()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    written = (rows.repartitionByRange(n, "key").sortWithinPartitions("key")
                   .mapInPandas(write, "name string, part int, piece int, documents bigint, tokens bigint").checkpoint())
    # One row per file of millions of tokens.
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_documents(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document in the files of ``manifest``.

    ``start`` counts the tokens of all documents before; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content, start in zip(frame["content"], frame["start"]):
                keys, tokens, decoder = unpack(content)
                ends = np.cumsum(tokens.astype(np.int64))
                ids = decoder.ids().astype("<u4")
                yield pd.DataFrame({"key": keys, "start": start + ends - tokens.astype(np.int64), "n_tokens": tokens.astype(np.int64),
                                    "ids_crc32": [zlib.crc32(ids[b - int(n):b]) for b, n in zip(ends.tolist(), tokens)]})

    files = read_files(spark, folder, manifest).join(manifest.select("name", "start"), "name")
    return files.select("content", "start").mapInPandas(read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, end_id: int = 1) -> DataFrame:
    """Tokenize all documents into files and return what the files hold of each."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_dir(spark, "tokens")
    manifest = write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text", tokenizer_file, folder, end_id)
    return read_token_documents(spark, folder, manifest).withColumnRenamed("key", "doc_id")
