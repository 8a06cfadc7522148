"""Toxicity scores from a bag of subwords.

A word's vector is the mean of the vectors of its character n-grams, a passage's
vector the mean over its words, and a linear softmax tells toxic from other
passages. A text is as toxic as its worst passage, so length doesn't hide an
insult. N-gram vectors and softmax are trained together. A misspelt word shares most n-grams with the
word it stands for, so it gets a similar vector though it was never seen.

Both steps are linear in the n-gram vectors. After training, each n-gram
therefore has one number, its effect on the toxic side, and scoring a text of any
length is a mean of remembered word effects.

The model is fitted on the driver from at most ``MOST_TEXTS`` labelled texts of at
most ``MOST_CHARACTERS`` characters together, chosen by a hash of doc_id. A text that no longer fits is left out
alone. Labels
are learned only from documents outside the held-out third. Null and blank texts
have no words; their score is that of a zero vector. Rows that repeat a doc_id
are each scored. Without labelled texts of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table, ship_package

MOST_TEXTS = 4_000
MOST_CHARACTERS = 15_000_000
HELD_OUT_MODULUS, HELD_OUT_REMAINDER = 3, 1
REJECT_FROM = 0.7
SUBWORD_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 4
PASSAGE = 6  # words
# A passage's mean is multiplied by SHARPNESS, as few of its words are toxic.
SHARPNESS, EPOCHS, BATCH, RATE = 15.0, 20, 128, 0.3
# Where the sums of squared gradients begin: the higher, the less n-grams move that only a few texts speak for.
STIFFNESS = 1e-5
REMEMBERED_WORDS = 400_000


def subwords(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of many words at once: (index of the word, bucket), with marks at the word's ends."""
    codes = np.frombuffer("".join(f"\x02{t.decode()}\x03" for t in tokens).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.cumsum(codes == 2, dtype=np.int32) - 1
    owners, buckets = [], []
    hashed = codes * np.uint64(0x9E3779B97F4A7C15)
    for length in range(2, max(SUBWORD_LENGTHS) + 1):
        shifted = codes[length - 1 :]
        hashed = (hashed[: len(shifted)] ^ (hashed[: len(shifted)] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + shifted
        if length in SUBWORD_LENGTHS:
            inside = word[: len(shifted)] == word[length - 1 :]
            owners.append(word[: len(shifted)][inside])
            buckets.append((((hashed[inside] * np.uint64(0x94D049BB133111EB)) >> np.uint64(40)) % np.uint64(BUCKETS)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(buckets)


def tokens_of(text: str | None) -> list[bytes]:
    """Words in lower case, without the marks that ``subwords`` adds. A word repeated in a row counts once."""
    tokens = (text or "").lower().replace("\x02", " ").replace("\x03", " ").encode().split()
    return [word for word, _ in groupby(tokens)]


@dataclass
class ToxicityModel:
    """The effect of each n-gram bucket and the softmax's offset; remembers the effects of words."""

    effects: np.ndarray
    offset: float
    known: dict[bytes, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        tokens = tokens_of(text)
        if new := [word for word in set(tokens) if word not in self.known]:
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known.clear()
                new = list(set(tokens))
            owner, bucket = subwords(new)
            total = np.bincount(owner, self.effects[bucket], len(new)) / np.maximum(np.bincount(owner, minlength=len(new)), 1)
            self.known.update(zip(new, total.tolist(), strict=True))
        if not tokens:
            return float(1 / (1 + np.exp(-self.offset)))
        starts = _passages(len(tokens))
        sums = np.add.reduceat(np.fromiter(map(self.known.__getitem__, tokens), np.float64, len(tokens)), starts)
        highest = (sums / np.diff(np.append(starts, len(tokens)))).max()
        return float(1 / (1 + np.exp(-np.clip(highest + self.offset, -50, 50))))


def _passages(n_tokens: int) -> np.ndarray:
    """Where the passages of a text begin."""
    return np.arange(0, max(1, n_tokens), PASSAGE)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each run, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit n-gram vectors and softmax together by mini-batches with adaptive steps.

    The first round learns every passage under its text's label. The later ones
    learn, of each text, the passage that scores highest: the one that makes a
    toxic text toxic, or the one that a clean text is most likely blamed for.
    """
    if len(texts) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(BUCKETS), -50.0)
    names: dict[bytes, int] = {}
    tokens = [np.array([names.setdefault(w, len(names)) for w in tokens_of(text)], np.int64) for text in texts]
    flat, sizes = np.concatenate(tokens), np.array([len(x) for x in tokens])
    starts = np.concatenate([_passages(n) + at for n, at in zip(sizes, np.cumsum(sizes) - sizes, strict=True) if n])
    lengths = np.diff(np.append(starts, len(flat)))
    text_of = np.repeat(np.arange(len(texts)), -(-sizes // PASSAGE))
    word, bucket = subwords(list(names))
    bucket = bucket[np.argsort(word, kind="stable")]
    n_grams = np.bincount(word, minlength=len(names))
    first_gram = np.cumsum(n_grams) - n_grams

    draw = np.random.default_rng(0)
    vectors = draw.normal(0, 0.1, (DIMENSIONS, BUCKETS)).astype(np.float32)
    output, offset = draw.normal(0, 0.1, (2, DIMENSIONS)), np.zeros(2)
    seen = [np.full(x.shape, STIFFNESS, np.float32) for x in (vectors, output, offset)]

    def step(which: int, values: np.ndarray, gradient: np.ndarray) -> None:
        seen[which] += gradient**2
        values -= (RATE * gradient / np.sqrt(seen[which])).astype(values.dtype)

    def learn(passages: np.ndarray) -> None:
        words = flat[_runs(starts[passages], lengths[passages])]
        owner = np.repeat(np.repeat(np.arange(len(passages)), lengths[passages]), n_grams[words])
        share = np.repeat(SHARPNESS / n_grams[words], n_grams[words]) / lengths[passages][owner]
        grams = bucket[_runs(first_gram[words], n_grams[words])]
        mean = np.stack([np.bincount(owner, share * row[grams], len(passages)) for row in vectors])
        chance = np.exp((logits := output @ mean + offset[:, None]) - logits.max(axis=0))
        error = (chance / chance.sum(axis=0) - np.eye(2)[toxic[text_of[passages]]].T) / len(passages)
        back = output.T @ error
        step(0, vectors, np.stack([np.bincount(grams, share * row[owner], BUCKETS) for row in back]))
        step(1, output, error @ mean.T)
        step(2, offset, error.sum(axis=1))

    for turn in range(EPOCHS):
        if turn == 0:
            chosen = draw.permutation(len(starts))
        else:
            effects = (output[1] - output[0]) @ vectors
            by_word = np.bincount(np.repeat(np.arange(len(names)), n_grams), effects[bucket], len(names)) / n_grams
            order = np.lexsort((np.add.reduceat(by_word[flat], starts) / lengths, text_of))
            chosen = draw.permutation(order[np.append(np.diff(text_of[order]) > 0, True)])
        for begin in range(0, len(chosen), BATCH):
            learn(chosen[begin : begin + BATCH])
    return ToxicityModel(SHARPNESS * (output[1] - output[0]) @ vectors, float(offset[1] - offset[0]))


def _remainder(modulus: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def fitting(sizes: Iterable[tuple[int, int]], most: int) -> list[int]:
    """Of (doc_id, size) in order, the doc_ids that fit into ``most`` together; one that doesn't fit is left out alone."""
    kept = []
    for doc, size in sizes:
        if size <= most:
            most -= size
            kept.append(doc)
    return kept


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents that aren't held out."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.where(_remainder(HELD_OUT_MODULUS) != HELD_OUT_REMAINDER)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TEXTS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    sizes = texts.groupBy("doc_id").agg(F.sum(F.length("text")).alias("size")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    kept = docs.sparkSession.createDataFrame([(doc,) for doc in fitting(sizes, MOST_CHARACTERS)], chosen.select("doc_id").schema)
    rows = texts.join(F.broadcast(kept), "doc_id").orderBy(F.xxhash64("doc_id"), "text").select("text", "toxic").toPandas()
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64))


def score_table(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of its texts, between 0 and 1, in ``column``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([model.score(text) for text in part], dtype="float64")

    return docs.withColumn(column, toxicity("text"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: held_out, score and predicted label."""
    docs = read_table(spark, folder, "documents")
    scored = score_table(docs.select("doc_id", "text"), fit(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", (_remainder(HELD_OUT_MODULUS) == HELD_OUT_REMAINDER).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_FROM).cast("int").alias("predicted"))
