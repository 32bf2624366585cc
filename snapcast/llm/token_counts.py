"""Token counts of texts, kept in a cache so that no text is encoded twice.

A text is known by the SHA-256 digest of its normalised content, a tokenizer by that of its file. The digests are
joined with the counts stored for that tokenizer. Only texts without a stored count are encoded, copies once, and
their counts are appended to the cache, so the next run over a grown corpus encodes the new texts alone.

The cache is a folder with one Parquet table per tokenizer version. An entry says the same whoever writes it:
runs that overlap or were stopped half way may leave an entry twice, which does no harm.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapcast.llm.tables import joined_by_key, kept
from snapcast.llm.words import chunks, text_bytes
from snapcast.session import scratch_path
from snapcast.sources.tables import read_table

ENTRY = "digest binary, n_tokens bigint"
TOKEN_LIMIT = 2048
# Missing digests up to this number (32 bytes each) go to every task, so that texts with a stored count stay where they are.
SENT_DIGESTS = 1 << 20
REMEMBERED_BYTES = 8 << 20


class TokenCounter:
    """Counts tokens by a tokenizer's file content: ``tokenizers`` JSON or a ``sentencepiece`` model.

    With ``by_words`` each different word is encoded once and remembered, up to ``REMEMBERED_BYTES`` of words.
    """

    def __init__(self, definition: bytes, by_words: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.by_words, self.known, self.size = by_words, {}, 0
        if definition[:1] == b"{":
            tokenizer = Tokenizer.from_str(definition.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.lengths = lambda texts: [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            pieces = sentencepiece.SentencePieceProcessor(model_proto=definition)
            self.lengths = lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]

    def count(self, texts: list[bytes]) -> list[int]:
        if not self.by_words:
            return self.lengths([x.decode() for x in texts])
        split = [x.split() for x in texts]
        new = list(set().union(*split) - self.known.keys())
        if self.size > REMEMBERED_BYTES:
            self.known, self.size, new = {}, 0, list(set().union(*split))
        self.known.update(zip(new, self.lengths([x.decode() for x in new])))
        self.size += sum(map(len, new))
        return [sum(map(self.known.__getitem__, words)) for words in split]


COUNTERS: dict = {}


def token_count(text: Column, definition: bytes, by_words: bool = False) -> Column:
    """The number of tokens of a text (null: empty), without special tokens at its ends. ``by_words`` is for tokenizers
    that drop white space."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        key = hashlib.sha256(definition).digest(), by_words
        counter = COUNTERS.setdefault(key, None) or TokenCounter(definition, by_words)
        COUNTERS[key] = counter
        data, starts = text_bytes(texts)
        found = []
        for first, last in chunks(starts):
            raw = data[starts[first] : starts[last]].tobytes()
            edges = (starts[first : last + 1] - starts[first]).tolist()
            found += counter.count([raw[a:b] for a, b in zip(edges, edges[1:])])
        return pa.array(found, pa.int64())

    return count(text)


def content_digest(text: Column, by_words: bool) -> Column:
    """SHA-256 of a text, null counting as empty. ``by_words`` makes each run of ASCII white space one space first and
    drops it at the ends, since the tokenizer doesn't see it."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " ")) if by_words else text, 256))


def count_tokens(docs: DataFrame, cache: str, definition: bytes, by_words: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, n_bytes (of the text in UTF-8) and n_tokens for each row of ``docs``.

    ``cache`` is a folder that this function fills and that later calls should name again. ``definition`` is the content
    of the tokenizer's file; set ``by_words`` if that tokenizer drops white space. A null text is an empty one with no
    tokens. Repeated rows and rows without a key each get their count.
    """
    spark = docs.sparkSession
    stored = os.path.join(cache, hashlib.sha256(definition).hexdigest())
    spark.createDataFrame([], ENTRY).write.mode("ignore").parquet(stored)
    content = F.col(text).cast("string")
    digest = content_digest(content, by_words).alias("digest")
    asked = kept(docs.select(F.col(key).alias("key"), F.coalesce(F.octet_length(content), F.lit(0)).cast("bigint").alias("n_bytes"), digest))
    missing = kept(asked.select("digest").distinct().join(spark.read.schema(ENTRY).parquet(stored), "digest", "left_anti"))
    number = missing.count()
    if number:
        texts = docs.select(digest, content.alias("text"))
        if number <= SENT_DIGESTS:
            texts = texts.join(F.broadcast(missing), "digest", "left_semi")
        texts = texts.groupBy("digest").agg(F.first("text").alias("text"))
        if number > SENT_DIGESTS:
            texts = texts.join(missing, "digest", "left_semi")
        texts.select("digest", token_count(F.col("text"), definition, by_words).alias("n_tokens")).write.mode("append").parquet(stored)
    counts = spark.read.schema(ENTRY).parquet(stored).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return joined_by_key(asked, counts, "digest").select(F.col("key").alias(key), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 2048 tokens.

    ``tokenizer`` is the tokenizer's file, by default the 49,000-token one for lower-case words in TOKENIZER_DIR.
    ``cache`` is the folder of stored counts; without one the counts serve this run only.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        definition = file.read()
    docs = read_table(spark, tables_dir, "documents")
    counts = count_tokens(docs, cache or scratch_path(spark, "token_counts"), definition, by_words=tokenizer is None)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
