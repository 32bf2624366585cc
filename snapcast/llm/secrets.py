"""Secrets in texts: key formats by pattern, and random strings by character statistics.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Other
long strings are judged by two Markov models of neighbouring characters, one of random strings and one
of ordinary identifiers: a string is a secret if the first makes it much likelier than the second.
All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.llm.tables import free_name
from snapcast.sources.tables import read_table

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_HINT = "(?i)passw|secret|token|api_?key"
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEXADECIMAL = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
# Printable ASCII: 95 characters from the space on.
SYMBOLS = 95
LEAST_LOG_RATIO = 10.0
TRAIN_TEXTS = 5_000
MANY_SECRETS = 50
SPANS = "array<struct<start:bigint,rank:int,end:bigint>>"


def matches(text: Column, pattern: str, rank: int, value_group: int = 0, value_length: int = 0) -> Column:
    """Where ``pattern`` matches, as (start, rank, end) in characters. Positions are sums of the lengths
    of the matches and of the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)), lambda x: F.length(x) >= value_length)
    parts = F.arrays_zip(between.alias("gap"), found.alias("hit"), long_enough.alias("valid"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        kept = F.when(F.coalesce(part["valid"], F.lit(False)), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    return F.aggregate(parts, start, add, lambda state: state["spans"])


def train(samples: DataFrame) -> list[float]:
    """How much likelier each pair of neighbouring characters is in random strings than in ordinary
    ones, as logarithms. ``samples`` has ``text`` and ``random`` (boolean); rows with nulls are left out. A pair seen in
    neither counts as even. Only the pair counts, at most 95 times 95 by label, reach the driver."""
    texts = samples.where("text is not null and random is not null").select("random", F.split("text", "").alias("c"))
    pairs = texts.select("random", F.explode(F.expr("arrays_zip(c, slice(c, 2, greatest(size(c) - 1, 0)))")).alias("p"))
    pairs = pairs.select("random", F.ascii(F.col("p")["c"]).alias("a"), F.ascii(F.col("p")["1"]).alias("b"))
    pairs = pairs.where("a between 32 and 126 and b between 32 and 126")
    counts = {(r.random, r.a, r.b): r.n for r in pairs.groupBy("random", "a", "b").agg(F.count("*").alias("n")).collect()}
    firsts: dict = {}
    for (label, a, _), n in counts.items():
        firsts[label, a] = firsts.get((label, a), 0) + n

    def chance(label: bool, a: int, b: int) -> float:
        return (counts.get((label, a, b), 0) + 0.5) / (firsts.get((label, a), 0) + 0.5 * SYMBOLS)

    seen = {(a, b) for _, a, b in counts}
    codes = range(32, 32 + SYMBOLS)
    return [math.log(chance(True, a, b) / chance(False, a, b)) if (a, b) in seen else 0.0 for a in codes for b in codes]


def log_ratio(string: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string of printable ASCII characters, random against ordinary."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - 32)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def add(state: Column, code: Column) -> Column:
        gain = F.when(state["last"] >= 0, F.get(table, state["last"] * SYMBOLS + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["sum"] + F.coalesce(gain, F.lit(0.0))).alias("sum"))

    return F.aggregate(codes, start, add, lambda state: state["sum"])


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", to: str = "secrets") -> DataFrame:
    """``docs`` with the column ``to``: every secret's span as (start, rank, end), by start and kind.

    Positions count characters, the end being exclusive; ``rank`` numbers KINDS. Matches of one kind never
    overlap. Random strings that touch a pattern's match are not reported again. A null or
    empty text has no secrets. An existing column ``to`` is replaced.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() == to.lower()))
    base, strings = free_name(docs, "known_formats"), free_name(docs, "long_strings")
    none, value = F.array().cast(SPANS), F.col(text)
    docs = docs.withColumn(
        base,
        F.concat(
            F.when(value.rlike(ASSIGNED_HINT), matches(value, ASSIGNED, 0, 2, 6)).otherwise(none),
            F.when(value.contains("AKIA"), matches(value, ACCESS_KEY, 1)).otherwise(none),
            F.when(value.rlike(HEXADECIMAL), matches(value, HEXADECIMAL, 2)).otherwise(none),
        ),
    ).withColumn(strings, F.when(value.rlike(CANDIDATE), matches(value, CANDIDATE, 3)).otherwise(none))

    def is_new(span: Column) -> Column:
        touched = F.exists(F.col(base), lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"]))
        string = F.substring(value, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))
        return ~touched & (log_ratio(string, model) >= LEAST_LOG_RATIO)

    found = F.when(F.size(strings) > 0, F.concat(F.col(base), F.filter(F.col(strings), is_new))).otherwise(F.col(base))
    return docs.withColumn(to, F.array_sort(found)).drop(base, strings)


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of secrets replaced by ``mark``. A text with many secrets is split into its characters once, so that
    no part of it is looked up from the start."""
    start = F.struct(F.array().cast("array<struct<start:bigint,size:bigint>>").alias("gaps"), F.lit(0).cast("bigint").alias("at"))

    def add(state: Column, span: Column) -> Column:
        gap = F.struct((state["at"] + 1).alias("start"), (span["start"] - state["at"]).alias("size"))
        new = (span["start"] >= state["at"]) & ((span["start"] > state["at"]) | (state["at"] == 0))
        gaps = F.when(new, F.array_append(state["gaps"], gap)).otherwise(state["gaps"])
        return F.struct(gaps.alias("gaps"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda state: F.array_append(state["gaps"], F.struct((state["at"] + 1).alias("start"), F.length(text).cast("bigint").alias("size")))
    gaps = F.aggregate(secrets, start, add, rest)
    few = F.transform(gaps, lambda gap: F.substring(text, gap["start"].cast("int"), gap["size"].cast("int")))
    letters = F.array(F.split(text, ""))
    many = F.transform(letters, lambda x: F.transform(gaps, lambda gap: F.array_join(F.slice(x, gap["start"].cast("int"), gap["size"].cast("int")), "")))[0]
    return F.when(F.size(secrets) > MANY_SECRETS, F.array_join(many, mark)).when(F.size(secrets) > 0, F.array_join(few, mark)).otherwise(text)


def labelled_strings(docs: DataFrame, texts: int = TRAIN_TEXTS) -> DataFrame:
    """Training samples from about ``texts`` documents, chosen by id hash: digests of the ids, written in the
    ways keys are written, as random strings; long words, single and joined, as ordinary identifiers."""
    share = texts / max(texts, docs.count())
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    written = F.array(digest, coded, F.upper(F.regexp_replace(coded, "[+/=]", "")), F.translate(coded, "+/", "-_"))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{4,}"), F.lit(0))
    joined = F.transform(F.slice(words, 1, 20), lambda w: F.concat(w, F.lit("_"), w, F.initcap(w), F.lit("-"), F.lower(w)))
    random = some.select(F.explode(written).alias("text"), F.lit(True).alias("random"))
    return random.unionByName(some.select(F.explode(F.concat(words, joined)).alias("text"), F.lit(False).alias("random")))


def joined_spans(spans: Column) -> Column:
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, a checksum of the known formats, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_strings(docs))).select("doc_id", "secrets")
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(joined_spans(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        joined_spans(F.col("secrets")).alias("spans"),
        count(3).alias("n_random"),
    )
