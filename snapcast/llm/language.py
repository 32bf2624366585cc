"""Language of texts by word frequencies, with letter sequences for unknown words.

A known word adds its log frequency in each language. An unknown word is judged at each of its letters by the
four letters that end there, or, where these are unknown too, by the last three, two or one. As these overlap, each counts
a quarter. So scripts without spaces are read in full. Scoring joins words and letters with a table
small enough to send to all workers. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from snapcast.llm.tables import free_name, kept
from snapcast.sources.tables import read_table

TRAIN_TEXTS = 6_000
LONGEST_SEQUENCE = 4
LONGEST_WORD = 64
LEAST_SEEN = 3
POOLED = 0.05
UNKNOWN = "und"


def letters_only(text: Column) -> Column:
    """The words of a text: runs of letters in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), lambda word: word != "")


def sequences(word: Column) -> Column:
    """For each letter of a word, the up to four letters that end there. A long word is split into its letters once."""
    start = lambda end: F.greatest(end - LONGEST_SEQUENCE + 1, F.lit(1))
    size = lambda end: F.least(end, F.lit(LONGEST_SEQUENCE))
    ends = F.sequence(F.lit(1), F.length(word))
    short = F.transform(ends, lambda end: F.substring(word, start(end), size(end)))
    split = F.transform(F.array(F.split(word, "")), lambda x: F.transform(ends, lambda end: F.array_join(F.slice(x, start(end), size(end)), "")))[0]
    return F.when(F.length(word) <= LONGEST_WORD, short).otherwise(split)


def ending(word: Column, size: int) -> Column:
    """The last ``size`` letters of words that have as many. The mark keeps letter sequences apart from words."""
    return F.when(F.length(word) >= size, F.concat(F.lit("~"), F.substring(word, -size, size)))


def train(samples: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], DataFrame]:
    """The languages in name order, and ``key`` (a word or a letter sequence) with ``logs``, one log frequency
    by language. The empty key has the logs of each language's part of all letters. Samples without text or language are left out. The caller bounds the samples, which also bounds
    the table; keys seen less than three times are left out. Each frequency is mixed with the mean of all languages, so that
    a language with few samples neither gains nor loses by the words it lacks.
    """
    words = samples.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.explode(letters_only(F.col(text))).alias("word"))
    words = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    parts = F.transform(sequences(F.col("word")), lambda part: F.array(*(ending(part, k) for k in range(1, LONGEST_SEQUENCE + 1))))
    whole = F.array(F.when(F.length("word") <= LONGEST_WORD, F.col("word")))
    counts = words.select("lang", F.explode(F.concat(whole, F.flatten(parts))).alias("key"), "n").where("key is not null")
    counts = kept(counts.groupBy("lang", "key").agg(F.sum("n").alias("n")))
    kind = F.when(F.col("key").startswith("~"), F.length("key") - 1).otherwise(0).alias("kind")
    totals = counts.groupBy("lang", kind).agg(F.sum("n").alias("total"))
    letters = {r.lang: r.total for r in totals.where("kind = 1").collect()}
    languages = sorted(letters)
    if not languages:
        return [], samples.sparkSession.createDataFrame([], "key string, logs array<double>")
    counts = counts.select("*", kind).join(F.broadcast(totals), ["lang", "kind"])
    shares = F.array(*(F.coalesce(F.max(F.when(F.col("lang") == x, F.col("n") / F.col("total"))), F.lit(0.0)) for x in languages))
    table = counts.groupBy("key").agg(shares.alias("shares"), F.sum("n").alias("n"))
    mean = F.aggregate("shares", F.lit(0.0), lambda total, x: total + x) / len(languages)
    table = table.withColumn("logs", F.transform("shares", lambda x: F.log((1 - POOLED) * x + POOLED * mean)))
    table = table.where(F.col("n") >= LEAST_SEEN).select("key", "logs")
    overall = [math.log(letters[x] / sum(letters.values())) for x in languages]
    return languages, kept(table.unionByName(samples.sparkSession.createDataFrame([("", overall)], "key string, logs array<double>")))


def predict(docs: DataFrame, languages: list[str], table: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with lang_pred and score, the chance of that language. Existing columns
    with these names are replaced. At least one column besides the text must remain.

    Texts that are null, empty or without letters get ``und`` and 0, as does every text if no language was learned. Texts
    whose letters are all unknown get the language with the most learned letters. Of equally likely languages the first in name order is taken. Equal rows are judged alike, each keeping its row.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() in ("lang_pred", "score")))
    if not languages:
        return docs.drop(text).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    row, word, part = (free_name(docs, name) for name in ("row", "word", "part"))
    others = [c for c in docs.columns if c != text]
    words = docs.withColumn(row, F.monotonically_increasing_id())
    words = words.select(row, *others, F.explode_outer(letters_only(F.col(text))).alias(word))

    def looked_up(rows: DataFrame, key: Column, name: str) -> DataFrame:
        logs = F.broadcast(table.select(F.col("key").alias(f"{name}_key"), F.col("logs").alias(name)))
        return rows.join(logs, key == F.col(f"{name}_key"), "left").drop(f"{name}_key")

    whole = free_name(docs, "whole")
    words = looked_up(words, F.col(word), whole)
    words = words.select("*", F.explode_outer(F.when(F.col(whole).isNull(), sequences(F.col(word)))).alias(part))
    logs = None
    for size in range(LONGEST_SEQUENCE, 0, -1):
        name = free_name(docs, f"logs{size}")
        key = ending(F.col(part), size)
        words = looked_up(words, key if logs is None else F.when(logs.isNull(), key), name)
        logs = F.col(name) if logs is None else F.coalesce(logs, F.col(name))
    sums = free_name(docs, "sums")
    overall = table.where("key = ''").first().logs
    added = lambda k: F.coalesce(F.get(F.col(whole), F.lit(k)), F.get(logs, F.lit(k)) / LONGEST_SEQUENCE)
    scores = F.array(*(F.coalesce(F.sum(added(k)), F.when(F.count(word) > 0, overall[k])) for k in range(len(languages))))
    # Spark sorts all letters to take the first of a string, but not to group by it.
    strings = [c for c in others if isinstance(docs.schema[c].dataType, (StringType, BinaryType))]
    judged = words.groupBy(row, *strings).agg(scores.alias(sums), *(F.first(c).alias(c) for c in others if c not in strings))
    best = F.array_max(sums)
    chance = 1 / F.aggregate(sums, F.lit(0.0), lambda total, x: total + F.exp(x - best))
    name = F.get(F.array(*(F.lit(x) for x in languages)), (F.array_position(sums, best) - 1).cast("int"))
    return judged.select(
        *others, F.coalesce(name, F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce(chance, F.lit(0.0)).alias("score")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the fold it belongs to.

    Learned from about 6,000 documents of each language, or all if it has fewer, chosen by id hash from those outside the
    held-out third (CRC-32 of the id text leaves 1 when divided by 3).
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    known = docs.where(~held_out & F.col("lang").isNotNull())
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("texts") < TRAIN_TEXTS * 1_000_000
    known = known.join(F.broadcast(sizes), "lang").where(chosen)
    return predict(docs.select("doc_id", held_out, "text"), *train(known))
