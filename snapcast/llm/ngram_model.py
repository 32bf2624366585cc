"""Language-model scores from a log-frequency Bloom filter of word and word-pair counts.

A count is stored as its logarithm's whole part: the filter gets one entry for each step up to it, and
reading a count means asking for step after step until one is missing. Filters are
built in segments by hash, each by one task, and sent to the workers in slices of bounded size; a
worker holds one slice at a time if there are several. The chance of a word given the one before mixes the pair's
count with the word's own frequency.

Beside this score stands an exact baseline from single words. Counts of frequent words, at most half a million, go to
all workers; the other words are joined with the full table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.llm.tables import kept
from snapcast.llm.words import chunks, mixed, slices, text_bytes, word_hashes
from snapcast.sources.tables import read_table

STEP = 1.5
BITS_PER_ENTRY = 10
PROBES = 5
SEGMENT_TEXT_BYTES = 16 << 20
TEXT_BYTES_AT_ONCE = 4 << 20
SLICE_BYTES = 256 << 20
FREQUENT_WORDS = 500_000
PAIR_WEIGHT = 200.0
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, the hash of each token with the one before, and
    where each text starts."""
    words, starts = word_hashes(texts)
    words = np.insert(words, starts[1:], END)
    starts = starts + np.arange(len(starts))
    before = np.concatenate([[START], words[:-1]]).astype(np.uint64)
    before[starts[:-1]] = START
    return words, mixed(before * np.uint64(0x9E3779B97F4A7C15) + words), starts


def entry_hashes(grams: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and stride of the bits that stand for each n-gram's entry of one step."""
    first = mixed(grams + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
    return first, mixed(first) | np.uint64(1)


def filter_bits(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter that holds the counts of distinct n-grams."""
    steps = np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64) + 1
    size = int(steps.sum()) * BITS_PER_ENTRY // 8 + 8
    bits = np.zeros(size * 8, bool)
    for step in range(int(steps.max(initial=0))):
        first, stride = entry_hashes(grams[steps > step], step)
        for k in range(PROBES):
            bits[(first + np.uint64(k) * stride) % np.uint64(size * 8)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class CountFilter:
    """Reads counts from the slices of a filter. ``places`` has slice, first byte and bytes of each
    segment."""

    def __init__(self, slices: list, places: np.ndarray):
        self.slices, self.places = slices, places

    def steps(self, grams: np.ndarray) -> np.ndarray:
        """How many steps of each n-gram are in the filter: 0 if it was not counted."""
        found = np.zeros(len(grams), np.int64)
        if not self.slices:
            return found
        number, start, size = self.places[(grams % np.uint64(len(self.places))).astype(np.int64)].T
        for k, piece in enumerate(self.slices):
            bits = np.frombuffer(piece.value if len(self.slices) == 1 else piece.load_from_path(piece._path), np.uint8)
            left, step = np.flatnonzero((number == k) & (size > 0)), 0
            while len(left):
                first, stride = entry_hashes(grams[left], step)
                for _ in range(PROBES):
                    at = (first % (size[left] * 8).astype(np.uint64)).astype(np.int64)
                    hit = (bits[start[left] + (at >> 3)] >> (at & 7).astype(np.uint8) & 1).astype(bool)
                    left, stride, first = left[hit], stride[hit], (first + stride)[hit]
                step += 1
                found[left] = step
        return found


def counted(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The different words of ``texts`` and their different pairs, each with how often they occur."""
    found = [[(np.zeros(0, np.uint64), np.zeros(0, np.int64))] for _ in range(2)]
    for part in slices(texts, TEXT_BYTES_AT_ONCE):
        for parts, grams in zip(found, tokens(part)):
            parts.append(np.unique(grams, return_counts=True))
    out = []
    for parts in found:
        grams, times = (np.concatenate(x) for x in zip(*parts))
        grams, place = np.unique(grams, return_inverse=True)
        out.append((grams, np.bincount(place, times, len(grams))))
    return out


def segment_counts(texts: DataFrame, segments: int) -> DataFrame:
    """``gram`` and ``n`` for each distinct token of ``texts`` (text), and one row per segment with its
    filter in ``bits`` that holds the counts of its words and word pairs."""

    def count(batches):
        for batch in batches:
            parts = []
            for grams, times in counted(batch.column(0)):
                segment = grams % np.uint64(segments)
                order = np.argsort(segment, kind="stable")
                edges = np.searchsorted(segment[order], np.arange(segments + 1))
                grams, times = grams[order], times[order].astype("<u4")
                parts += [[x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])] for x in (grams, times)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(segments), pa.int32()), *(pa.array(x, pa.binary()) for x in parts)],
                ["segment", "words", "word_counts", "pairs", "pair_counts"],
            )

    def build(table: pa.Table) -> pa.Table:
        totals = []
        for names, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
            grams = np.frombuffer(b"".join(table[names].to_pylist()), "<u8")
            times = np.frombuffer(b"".join(table[counts].to_pylist()), "<u4")
            marks, grams = pd.factorize(grams)
            totals.append((grams, np.bincount(marks, times, len(grams)).astype(np.int64)))
        (words, counts), (pairs, times) = totals
        bits = filter_bits(np.concatenate([words, pairs]), np.concatenate([counts, times]))
        segment = table["segment"][0].as_py()
        return pa.table({
            "segment": pa.array(np.full(len(words) + 1, segment), pa.int32()),
            "gram": pa.array(np.append(words, np.uint64(0)).view(np.int64)),
            "n": pa.array(np.append(counts, 0)),
            "bits": pa.array([None] * len(words) + [bits], pa.binary()),
        })

    packed = texts.select("text").mapInArrow(count, "segment int, words binary, word_counts binary, pairs binary, pair_counts binary")
    return packed.groupBy("segment").applyInArrow(build, "segment int, gram bigint, n bigint, bits binary")


def load_filter(counts: DataFrame, segments: int) -> CountFilter:
    """The filter of ``segment_counts``, sent to the workers in slices of about 256 MB."""
    context = counts.sparkSession.sparkContext
    places, slices, held = np.zeros((segments, 3), np.int64), [], bytearray()
    for row in counts.where("bits is not null").select("segment", "bits").toLocalIterator():
        if held and len(held) + len(row.bits) > SLICE_BYTES:
            slices.append(context.broadcast(bytes(held)))
            held = bytearray()
        places[row.segment] = len(slices), len(held), len(row.bits)
        held += row.bits
    if held:
        slices.append(context.broadcast(bytes(held)))
    return CountFilter(slices, places)


def frequent_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes, sorted, and counts of all words above a count that at most half a million reach."""
    spread = words.groupBy(F.floor(F.log2("n") * 8).alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size"))
    least, total = 1 << 62, 0
    for row in spread.collect():
        total += row.words
        if total > FREQUENT_WORDS:
            break
        least = row.size
    kept_words = words.where(F.floor(F.log2("n") * 8) >= least).select("gram", "n").toArrow()
    grams, counts = kept_words["gram"].to_numpy().view(np.uint64), kept_words["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], counts[order]


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities of the whole text. ``base_score`` uses single words, one added to each count;
    ``score`` is the model's. ``training`` has the texts to learn from in ``text``. A text that is null,
    empty or blank is a lone end token. Without training texts nothing is known and every token has the chance 1.
    Rows that share a key are scored each. Other columns are left out.
    """
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = max(64, size // SEGMENT_TEXT_BYTES)
    counts = kept(segment_counts(training, segments))
    words = counts.where("bits is null").select("gram", "n")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model, (frequent, times) = load_filter(counts, segments), frequent_words(words)
    known = docs.sparkSession.sparkContext.broadcast((frequent, np.log10(times + 1.0)))
    floor = float(np.log10(total + different + 1))

    def score(batches):
        for batch in (b.slice(x, y - x) for b in batches for x, y in chunks(text_bytes(b.column(1))[1], TEXT_BYTES_AT_ONCE)):
            words, pairs, starts = tokens(batch.column(1))
            marks, grams = pd.factorize(words)
            sizes = np.diff(starts)
            row = np.repeat(np.arange(len(sizes)), sizes)
            hashes, logs = known.value
            at = np.minimum(np.searchsorted(hashes, grams), max(0, len(hashes) - 1))
            found = hashes[at] == grams if len(hashes) else np.zeros(len(grams), bool)
            base = np.where(found, logs[at] if len(hashes) else 0.0, 0.0)[marks]
            steps = model.steps(grams)
            count = np.where(steps > 0, np.ceil(STEP ** (steps - 1.0)), 0)
            alone = ((count + 1) / (total + different + 1))[marks]
            steps = model.steps(pairs)
            both = np.where(steps > 0, np.ceil(STEP ** (steps - 1.0)), 0)
            before = np.concatenate([[0.0], (count * STEP)[marks][:-1]])
            before[starts[:-1]] = count[marks[starts[1:] - 1]] * STEP
            chance = (both + PAIR_WEIGHT * alone) / (np.maximum(before, both) + PAIR_WEIGHT)
            rare = np.flatnonzero(~found[marks])
            pair, number = np.unique(np.stack([row[rare], marks[rare]]), axis=1, return_counts=True)
            owner = np.concatenate([np.arange(len(sizes)), pair[0]])
            first = np.arange(len(owner)) < len(sizes)
            other = np.concatenate([mixed(words[starts[:-1]] + starts[:-1].astype(np.uint64)), grams[pair[1]]])
            whole = lambda values: np.where(first, np.add.reduceat(values, starts[:-1])[owner], 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner)),
                    pa.array(other.view(np.int64)),
                    pa.array(np.concatenate([np.zeros(len(sizes), np.int64), number])),
                    pa.array(np.where(first, sizes[owner], 0)),
                    pa.array(whole(found[marks].astype(np.int64))),
                    pa.array(whole(base)),
                    pa.array(whole(np.log10(chance))),
                ],
                ["row", "gram", "times", "n_tokens", "n_known", "base", "score"],
            )

    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("at"), F.col(key).alias("key")).alias("row"), F.col(text).cast("string"))
    kind = rows.schema["row"].dataType.simpleString()
    parts = rows.mapInArrow(score, f"row {kind}, gram bigint, times bigint, n_tokens bigint, n_known bigint, base double, score double")
    joined = parts.join(words, "gram", "left")
    rare = F.coalesce(F.col("times") * F.log10(F.col("n") + F.lit(1.0)), F.lit(0.0))
    sums = joined.groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rare).alias("base"),
        F.sum("score").alias("score"),
    )
    return sums.select(
        F.col("row.key").alias(key), "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * floor).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by a model of the documents outside the held-out seventh (CRC-32 of the id
    text leaves 2 when divided by 7)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
