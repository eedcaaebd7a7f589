"""Tell the language of texts with averaged subword embeddings.

A text's features are the runs of two to four bytes inside its words, word
edges included, hashed to buckets.  The mean of the buckets' embeddings goes
through a linear softmax.  Both are trained by stochastic gradient descent on
a bounded sample of labelled rows; a held-back part of the sample sets the
temperature that makes scores honest probabilities.

Scores only compare the learned languages with one another.  Whether a text is
in any of them is told by how common its subwords are in the language found:
the mean logarithm of their frequency, which does not depend on the number of
languages.  The held-back part sets how far it may lie below the usual.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import top_k_per_group

BUCKET_BITS = 16
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
# ASCII signs and digits become blanks; letters and all bytes of other characters stay.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
# Subwords of a text in an unknown language are at least e^2.5, or 12, times rarer than usual.
LEAST_USUAL = -2.5
MIX = np.uint32(2654435761)


def subwords(text: str) -> np.ndarray:
    """Buckets of all subwords of ``text``, in order, repeats included."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(WORD_BYTES) + b"   "
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    inner = b != 32
    two = b[:-3] | b[1:-2] << np.uint32(8)
    three = two | b[2:-1] << np.uint32(16)
    four = three | b[3:] << np.uint32(24)
    # A run may start or end with one blank, a word's edge, but holds none inside.
    whole = inner[1:-2]
    found = [two[inner[:-3] & whole], three[whole] ^ np.uint32(0x5BD1E995), four[whole & inner[2:-1]] ^ np.uint32(0x27D4EB2F)]
    return (np.concatenate(found) * MIX) >> np.uint32(32 - BUCKET_BITS)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights``: the logits that each bucket adds to the mean, one column for each language.

    ``usual``: the logarithm of each bucket's frequency in each language, less its mean over texts of the language.
    """

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5
    usual: np.ndarray | None = None
    least_usual: float = LEAST_USUAL

    def logits(self, found: np.ndarray) -> np.ndarray:
        if len(found) > 4000:  # counting first is cheaper than one row of weights for each subword
            return np.bincount(found, minlength=len(self.weights)) @ self.weights / len(found)
        return self.weights[found].mean(axis=0, dtype=np.float64) if len(found) else np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the text is accepted as being in that language."""
        if not self.languages or text is None or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        found = subwords(text)
        p = _softmax(self.logits(found) / self.temperature)
        best = int(p.argmax())
        known = self.usual is None or not len(found) or self.usual[best][found].mean(dtype=np.float64) >= self.least_usual
        return self.languages[best], float(p[best]), bool(known and p[best] >= self.threshold)


def fit(texts: list[str], labels: list[str], width: int = 16, passes: int = 3, rate: float = 0.1, seed: int = 0,
        lost: float = 0.001) -> LanguageModel:
    """Train on whole texts and on one line of each, so that short texts are learned too.

    One fifth of the texts is held back for calibration.  The rejection score
    is at most one half, and lower where more than the share ``lost`` of the
    held-back texts would fall below it; so is ``LEAST_USUAL``.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    rng = np.random.default_rng(seed)
    samples: list[tuple[bool, int, np.ndarray, np.ndarray, int]] = []
    for text, label in zip(texts, labels):
        held = rng.random() < 0.2
        lines = [line for line in text.split("\n") if LETTER.search(line)]
        for part in [text, lines[rng.integers(len(lines))]] if lines else []:
            buckets, counts = np.unique(subwords(part), return_counts=True)
            samples.append((held, languages.index(label), buckets, (counts / counts.sum()).astype(np.float32), int(counts.sum())))
    embedding = rng.uniform(-1 / width, 1 / width, (1 << BUCKET_BITS, width)).astype(np.float32)
    output = np.zeros((width, len(languages)), np.float32)
    train = [s for s in samples if not s[0]] or samples
    for turn in range(passes):
        for k, i in enumerate(rng.permutation(len(train))):
            _, label, buckets, share, _ = train[i]
            step = np.float32(rate * (1 - (turn + k / len(train)) / passes))
            hidden = share @ embedding[buckets]
            error = _softmax(hidden @ output)
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(hidden, error)
            # Scaled so that the mean embedding moves by one step, however many subwords the text has.
            embedding[buckets] -= np.outer(step / (share @ share) * share, back)
    weights = embedding @ output
    model = LanguageModel(languages, weights)
    held = [s for s in samples if s[0]] or samples
    raw = np.array([share @ weights[buckets] for _, _, buckets, share, _ in held], np.float64)
    truth = np.array([label for _, label, *_ in held])
    options = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(raw / t)[np.arange(len(raw)), truth] + 1e-12).mean() for t in options]
    model.temperature = float(options[int(np.argmin(loss))])
    model.threshold = float(min(0.5, np.quantile(_softmax(raw / model.temperature).max(axis=1), lost)))
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.1)
    for _, label, buckets, share, n in train:
        counts[label, buckets] += share * n
    frequency = counts / counts.sum(axis=1, keepdims=True)
    usual = np.log(frequency)
    model.usual = (usual - (frequency * usual).sum(axis=1, keepdims=True)).astype(np.float32)
    means = [share @ model.usual[label, buckets] for _, label, buckets, share, _ in held]
    model.least_usual = float(min(LEAST_USUAL, np.quantile(means, lost)))
    return model


def labelled_sample(docs: DataFrame, key: str, text: str, label: str, usable: Column, per_label: int = 1000) -> tuple[list[str], list[str]]:
    """At most ``per_label`` whole texts of each label among ``usable`` rows, picked by a hash of the key."""
    rows = docs.filter(usable & F.col(label).isNotNull() & F.col(text).isNotNull())
    picked = top_k_per_group(rows.select(F.col(key).alias("_key"), F.col(label).alias("_label")), ["_label"],
                             [F.xxhash64("_key"), F.col("_key")], per_label).select("_key").distinct()
    # The picked keys number per_label for each language at most.
    sample = rows.join(F.broadcast(picked), F.col(key) == F.col("_key"), "left_semi").select(text, label, key)
    found = sorted(tuple(r) for r in sample.toLocalIterator())
    return [r[0] for r in found], [r[1] for r in found]


def predict_languages(docs: DataFrame, text: str, model: LanguageModel, name: str = "language") -> DataFrame:
    """Add struct ``name`` (lang_pred, score, accepted) to every row.

    Missing texts and texts without a letter are ``und``, score 0, not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one row of floats for each of 65,536 buckets

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.predict(t if isinstance(t, str) else None) for t in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score", "accepted"])

    return docs.withColumn(name, predict.asNondeterministic()(F.col(text)))


def held_out(key: str) -> Column:
    """One row in three, by key, is never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(*labelled_sample(docs, "doc_id", "text", "lang", ~held_out("doc_id")))
    return (predict_languages(docs.select("doc_id", "text"), "text", model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "language.*"))
