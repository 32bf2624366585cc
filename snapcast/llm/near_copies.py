"""Near-duplicate documents by order MinHash, checked by banded alignment.

A document is its sequence of five-word runs, letter case and white space aside. Hashes deal the runs
into 128 shares, a repeated run counting anew each time, and the smallest hash of each share is sampled; an
empty share takes the next one's. Each band picks five of the samples and keeps them in text order, so
texts agree in a band if they share these runs in the same order. Of two texts of 50 words or more that share 0.8 of their
runs, all but about one in 10,000 agree in one of the 64 bands. Of texts that share half of their runs, most agree too.
Texts that agree are candidates. An alignment within a band of diagonals counts the runs that both have in order; the pair is linked if
these are at least 0.8 of all runs that either text has.

Exact copies are reduced to one representative first. In a bucket of candidates every text is compared
with the first one; the first bands do so for all texts, the others where a bucket still holds several groups. Buckets that
then still do are crowded, by variants of one text or by a frequent passage. Their texts, and all texts of up to 50 words, for
which sketches are less sure, are compared if they share one of their rarest runs: texts that share 0.8 of their runs must
share one of the rarest fifth of them, in any common order of runs, so no pair is lost there. Texts of
one group are never compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from snapcast.llm.components import connected_components
from snapcast.llm.tables import kept
from snapcast.llm.words import HASHED_BYTES, chunks, followed, mixed, return_memory, slices, word_hashes
from snapcast.sources.tables import read_table

RUN_WORDS = 5
SIMILARITY = 0.8
SHARES = 128
BANDS = 64
RUNS_IN_BAND = 5
PARITY_BITS = 2048
# Bands that join large groups of copies first, so that the other bands only bring together texts of different groups.
FIRST_BANDS = 8
# Texts of up to so many words are compared completely.
SHORT_WORDS = 50
LEAST_RUNS = 16
RUNS_AT_ONCE = 1 << 17
SENT_IDS = 1 << 20


def word_runs(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs in text order and where each text's runs start. A text of one to
    four words is a single run."""
    counts = np.diff(starts)
    runs = np.concatenate([followed(words, RUN_WORDS), np.zeros(min(len(words), RUN_WORDS - 1), np.uint64)])
    short = np.flatnonzero((counts > 0) & (counts < RUN_WORDS))
    for k in short:
        runs[starts[k]] = followed(words[starts[k] : starts[k + 1]], int(counts[k]))[0]
    lengths = np.where(counts >= RUN_WORDS, counts - RUN_WORDS + 1, np.minimum(counts, 1))
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[:-1] - ends + lengths, lengths)
    return runs[at], np.concatenate([[0], ends])


def labelled_occurrences(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The runs, hashed anew with how often the same run came before in its text."""
    row = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    keys = runs ^ mixed(row + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    at = np.arange(len(keys))
    again = np.empty(len(keys), np.uint64)
    again[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(again > 0, mixed(runs + again), runs)


def sketch_bands(runs: np.ndarray, labelled: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per text and one column per band: the hash of the band's runs in text order. Each text
    must have runs."""
    texts = len(starts) - 1
    row = np.repeat(np.arange(texts), np.diff(starts))
    hashes = mixed(labelled)
    width = max(1, texts.bit_length())
    order = np.argsort((row.astype(np.uint64) << np.uint64(64 - width)) | (hashes >> np.uint64(width)), kind="stable")
    cell = row * SHARES + (hashes >> np.uint64(64 - SHARES.bit_length() + 1)).astype(np.int64)
    least = order[np.flatnonzero(np.diff(cell[order], prepend=-1))]
    place = np.full(texts * SHARES, -1)
    place[cell[least]] = least
    place = place.reshape(texts, SHARES)
    full = np.where(np.hstack([place, place]) >= 0, np.arange(2 * SHARES), 4 * SHARES)
    after = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1][:, :SHARES] % SHARES
    place = np.take_along_axis(place, after, 1)
    choice = np.random.default_rng(1)
    out = np.empty((texts, BANDS), np.uint64)
    for band in range(BANDS):
        chosen = np.sort(place[:, choice.choice(SHARES, RUNS_IN_BAND, replace=False)], axis=1)
        joined = np.full(texts, band + 1, np.uint64)
        for k in range(RUNS_IN_BAND):
            joined = (joined ^ runs[chosen[:, k]]) * np.uint64(0x9E3779B97F4A7C15)
            joined ^= joined >> np.uint64(32)
        out[:, band] = joined
    return out


@F.arrow_udf(ArrayType(LongType()))
def bands_of(texts: pa.Array) -> pa.Array:
    """The band hashes of each text; none for a text without words."""
    sizes, values = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for part in slices(texts, HASHED_BYTES):
        runs, starts = word_runs(*word_hashes(part))
        full = np.diff(starts) > 0
        sizes.append(np.where(full, BANDS, 0))
        if full.any():
            filled = np.append(starts[:-1][full], starts[-1])
            values.append(sketch_bands(runs, labelled_occurrences(runs, filled), filled).ravel().view(np.int64))
    return_memory()
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(values)))


@F.arrow_udf(BinaryType())
def packed_words(texts: pa.Array) -> pa.Array:
    """Each text's word hashes, shortened to 32 bits, as one value."""
    found = []
    for part in slices(texts, HASHED_BYTES):
        words, starts = word_hashes(part)
        small = (words >> np.uint64(32)).astype("<u4")
        found += [small[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
    return_memory()
    return pa.array(found, pa.binary())


def shared_in_order(a: list, b: list, reach: int) -> int:
    """Length of the longest common subsequence of ``a`` and ``b`` whose matches lie at most ``reach``
    places apart. Each bit of an integer stands for a place in ``a``, so a whole row of the alignment
    is one addition."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    if not a or not b:
        return head + tail
    places: dict = {}
    for k, run in enumerate(a):
        places.setdefault(run, []).append(k)
    whole = (1 << len(a)) - 1
    rest = whole
    for k, run in enumerate(b):
        if run in places:
            matches = sum(1 << x for x in places[run] if abs(x - k) <= reach) & rest
            rest = ((rest + matches) | (rest - matches)) & whole
    return head + tail + len(a) - rest.bit_count()


def aligned_similarity(a: bytes, b: bytes) -> float:
    """Runs that two texts share in order, by all runs of either. 0 where this must be below 0.8."""
    runs = []
    for words in (a, b):
        words = np.frombuffer(words, "<u4").astype(np.uint64)
        runs.append(word_runs(words, np.array([0, len(words)]))[0].tolist())
    both = len(runs[0]) + len(runs[1])
    reach = int(both * (1 - SIMILARITY) / (1 + SIMILARITY))
    if not both or abs(len(runs[0]) - len(runs[1])) > reach:
        return 0.0
    shared = shared_in_order(*runs, reach)
    return shared / (both - shared)


@F.arrow_udf(DoubleType())
def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([aligned_similarity(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())


def unpacked(words: pa.Array):
    """Texts given as packed words, some at a time: first and last text, their runs with repeated ones numbered, and where each text's start."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False) // 4 + PARITY_BITS // 4
    for first, last in chunks(np.concatenate([[0], np.cumsum(sizes)]), RUNS_AT_ONCE):
        packed = [np.frombuffer(x, "<u4").astype(np.uint64) for x in words.slice(first, last - first).to_pylist()]
        runs, starts = word_runs(np.concatenate(packed), np.cumsum([0, *map(len, packed)]))
        yield first, last, labelled_occurrences(runs, starts), starts


def run_rows(words: DataFrame) -> DataFrame:
    """``id``, ``size`` and ``run``: a row for each run of the texts in ``words`` (id, words), with the number of all the text's runs."""

    def rows(batches):
        for batch in batches:
            for first, last, runs, starts in unpacked(batch.column(1)):
                sizes = np.diff(starts)
                owner = pa.array(np.repeat(np.arange(first, last), sizes))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), pa.array(np.repeat(sizes, sizes)), pa.array(runs.view(np.int64))], ["id", "size", "run"])

    return words.select("id", "words").mapInArrow(rows, f"id {words.schema['id'].dataType.simpleString()}, size bigint, run bigint")


@F.arrow_udf(ArrayType(LongType()))
def parity_bits(words: pa.Array) -> pa.Array:
    """For each text a row of bits, each telling if an odd number of its runs fall there by hash."""
    values = [np.zeros(0, np.int64)]
    for _, _, runs, starts in unpacked(words):
        row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        cell = (mixed(runs) % np.uint64(PARITY_BITS)).astype(np.int64)
        odd = np.bincount(row * PARITY_BITS + cell, minlength=(len(starts) - 1) * PARITY_BITS) % 2
        values.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1, dtype=np.int32) * (PARITY_BITS // 64)), pa.array(np.concatenate(values)))


def rare_runs(words: DataFrame) -> DataFrame:
    """``run``, ``id`` and ``size`` (all its runs) for the rarest fifth of each text's runs that other texts have too.

    Many runs occur in exactly the same texts; one of them stands for all, so a pair is not made once for each run it shares.
    """
    runs = run_rows(words)
    shared = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("id")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "run"))
    rare = runs.join(shared, "run").withColumn("place", place)
    rare = kept(rare.where(F.col("place") <= F.floor(F.col("size") * (1 - SIMILARITY) + 1e-6) + 1).select("run", "id", "size"))
    holders = rare.groupBy("run").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("p"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("q"))
    return kept(rare.join(holders.where("n > 1").groupBy("n", "p", "q").agg(F.min("run").alias("run")).select("run"), "run"))


def pairs_by_rare_runs(words: DataFrame, groups: DataFrame) -> DataFrame:
    """``id`` and ``head``: all pairs of the texts in ``words`` from different groups that have a rare run in common and can
    share 0.8 of their runs. Then at most a ninth of both texts' runs belong to one of them only. Each such run
    flips one bit, so texts whose bits differ in more places are left out within the join. A pair with many rare runs in
    common meets at each of them; only the smallest makes a row, as far as both texts' ``LEAST_RUNS`` smallest ones show it."""
    rare = rare_runs(words)
    place = F.row_number().over(Window.partitionBy("id").orderBy("run"))
    least = rare.withColumn("place", place).where(F.col("place") <= LEAST_RUNS).groupBy("id").agg(F.collect_list("run").alias("least"))
    details = words.join(least, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    details = details.select("id", F.coalesce("component", "id").alias("group"), "least", parity_bits("words").alias("bits"))
    details = details.select("id", "group", "least", *(F.coalesce(F.col("bits")[k], F.lit(0)).alias(f"bits_{k}") for k in range(PARITY_BITS // 64)))
    rare = kept(rare.join(details, "id"))
    flips = [F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in rare.columns if c.startswith("bits_")]
    most = (F.col("a.size") + F.col("b.size")) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6
    can_match = (sum(flips[1:8], flips[0]) <= most) & (sum(flips[1:], flips[0]) <= most)
    first = F.expr("not arrays_overlap(filter(a.least, x -> x < a.run), b.least)")
    joined = rare.alias("a").join(rare.alias("b"), F.expr("a.run = b.run and a.id > b.id and a.group != b.group") & can_match & first)
    return joined.select(F.col("a.id").alias("id"), F.col("b.id").alias("head")).distinct()


def words_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and the packed words of each text in ``rows`` (id, text) whose id is in ``ids``. Up to ``SENT_IDS`` ids go to every task, so
    that texts stay where they are; with more, the packed words are shuffled, not the texts."""
    ids = kept(ids.distinct())
    if ids.count() <= SENT_IDS:
        found = rows.join(F.broadcast(ids), "id", "left_semi").select("id", packed_words("text").alias("words"))
    else:
        found = rows.select("id", packed_words("text").alias("words")).join(ids, "id", "left_semi")
    return kept(found.dropDuplicates(["id"]))


def alike(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The links (a, b) among ``pairs`` (id, head) of texts in ``rows``: those whose alignment reaches the limit."""
    pairs = kept(pairs)
    words = words_of(rows, pairs.select(F.explode(F.array("id", "head")).alias("id")))
    pairs = pairs.join(words, "id").join(words.select(F.col("id").alias("head"), F.col("words").alias("others")), "head")
    return kept(pairs.where(similarity("words", "others") >= SIMILARITY).select(F.col("id").alias("a"), F.col("head").alias("b")))


def alike_groups(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all texts linked with another. ``texts`` has id, bands (hashes) and short (whether to compare
    the text completely); ``rows`` has id and text."""
    few = texts.select("id", F.explode(F.slice("bands", 1, FIRST_BANDS)).alias("bucket"))
    first = few.groupBy("bucket").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1").select("bucket", "head")
    links = alike(few.join(first, "bucket").where("id > head").select("id", "head").distinct(), rows)
    groups = connected_components(links)

    own = texts.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("component", "id"))
    several = own.select("group", F.explode("bands").alias("bucket")).groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    members = texts.select("id", F.explode("bands").alias("bucket")).join(several.where("least != most").select("bucket"), "bucket")
    members = kept(members.join(own.select("id", "group"), "id"))
    heads = members.groupBy("bucket").agg(F.min("id").alias("head"), F.min_by("group", "id").alias("head_group"), F.count("*").alias("n"))
    members = members.join(heads, "bucket")
    others = members.where("group != head_group")
    found = alike(others.select("id", "head").distinct(), rows)
    apart = others.where("n > 2").join(found.toDF("id", "head"), ["id", "head"], "left_anti").select("bucket").distinct()
    links = links.unionByName(found)
    crowded = members.join(apart, "bucket", "left_semi").select("id")
    compared = words_of(rows, crowded.unionByName(texts.where("short").select("id")))
    return connected_components(links.unionByName(alike(pairs_by_rare_runs(compared, groups), rows)))


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key and ``group_id``, the smallest key of its group of exact
    and near copies. A document without copies is a group of its own.

    Texts that are null, empty or blank have no runs; they are grouped only with texts that are exactly
    equal, null counting as empty. Rows that share a key and text share a group. A row without a key gets the
    group of its text.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    short = F.size(F.split("text", r"[ \t-\r]+", SHORT_WORDS + 2)) < SHORT_WORDS + 2
    prints = rows.select("id", F.xxhash64("text").alias("p"), F.xxhash64(F.lit(1), "text").alias("q"), bands_of("text").alias("bands"), short.alias("short"))
    prints = kept(prints)
    texts = kept(prints.groupBy("p", "q").agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("short").alias("short")))
    groups = alike_groups(texts.where("id is not null and size(bands) > 0").select("id", "bands", "short"), rows)
    classes = texts.join(groups, texts["id"] == groups["node"], "left")
    classes = classes.select("p", "q", F.coalesce("component", "id").alias("group_id"))
    return prints.join(classes, ["p", "q"]).select(F.col("id").alias(key), "group_id")


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its exact and near copies."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
