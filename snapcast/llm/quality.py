"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The model is one weight per hash bucket. A text's score is the logistic of the sparse dot product of
its single words, pairs of neighbouring words and immediate repetitions with those weights. Words keep their case, since
shouting and boilerplate show in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.llm.words import HASHED_BYTES, followed, mixed, return_memory, slices, word_hashes
from snapcast.sources.tables import read_table

BUCKETS = 1 << 18
TRAIN_ROWS = 20_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every text's n-grams, and where each text's buckets start. Every text, also an
    empty one, has at least the bucket that serves as intercept."""
    words, starts = word_hashes(texts, lower=False)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inner = row[1:] == row[:-1]
    pairs = followed(words, 2)
    pairs[words[1:] == words[:-1]] = 1
    row = np.concatenate([np.arange(len(starts) - 1), row, row[1:][inner]])
    grams = np.concatenate([np.zeros(len(starts) - 1, np.uint64), words, pairs[inner]])
    order = np.argsort(row, kind="stable")
    return (mixed(grams[order]) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(row[order], np.arange(len(starts)))


def train_part(texts: pa.Array, wanted: np.ndarray, epochs: int, alpha=1.0, beta=1.0, l1=0.005, l2=0.1) -> np.ndarray:
    """Follow-the-regularised-leader over one part of the sample, text by text."""
    z, n, rows = np.zeros(BUCKETS), np.zeros(BUCKETS), []
    for part in slices(texts, HASHED_BYTES):
        grams, starts = features(part)
        counts = (np.unique(grams[a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:]))
        rows += [(at, times / times.sum() ** 0.5) for at, times in counts]

    def weights(z, n):
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for (at, values), label in zip(rows, wanted):
            w = weights(z[at], n[at])
            slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    return weights(z, n)


def train(samples: DataFrame, text: str = "text", label: str = "label", parts: int = 6, epochs: int = 4) -> np.ndarray:
    """Weights fitted to labelled texts (label 0 or 1; rows with a null label are left out).

    The sample is dealt over ``parts`` tasks by a hash of the text, each task fits its share and the
    shares' weights are averaged. The caller bounds the sample. Without any sample all weights are
    zero, so every score is one half.
    """

    def fit(share: pa.Table) -> pa.Table:
        wanted = share["label"].to_numpy().astype(float)
        fitted = train_part(share["text"].combine_chunks(), wanted, epochs)
        return_memory()
        return pa.table({"weights": [fitted.astype("<f4").tobytes()]})

    rows = samples.select(F.col(text).cast("string").alias("text"), F.col(label).cast("int").alias("label"))
    rows = rows.where("label is not null").withColumn("share", F.pmod(F.xxhash64("text"), F.lit(parts)))
    fitted = [np.frombuffer(r.weights, "<f4") for r in rows.groupBy("share").applyInArrow(fit, "weights binary").collect()]
    return np.mean(fitted, axis=0) if fitted else np.zeros(BUCKETS, np.float32)


def quality_score(weights: np.ndarray, text: Column) -> Column:
    """The chance that a text carries label 1, from 0 to 1. A null counts as an empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [np.zeros(0)]
            for part in slices(texts, HASHED_BYTES):
                grams, starts = features(part)
                found.append(np.add.reduceat(weights[grams].astype(float), starts[:-1]) / np.sqrt(np.diff(starts)))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30))))
        return_memory()

    return score(text)


def train_on_labels(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights from documents joined with ``labels`` (doc_id, quality).

    Only documents outside the held-out fifth (CRC-32 of the id text divisible by 5) are used, and of
    those a sample by id hash of about ``train_rows``, the bound on what is fitted and broadcast.
    """
    known = labels.where("quality is not null and doc_id is not null and crc32(cast(doc_id as string)) % 5 != 0")
    share = train_rows / max(train_rows, known.count())
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    known = known.select("doc_id", F.col("quality").alias("label"))
    return train(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with the fold it belongs to and the decision at 0.3."""
    docs = read_table(spark, tables_dir, "documents")
    weights = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        quality_score(weights, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
