"""Token counts against the tokenizer itself, and what the cache saves."""

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapcast.llm import token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
# Made-up texts: special strings, odd white space, accents written in two ways, a long one, nulls and copies.
TEXTS = [
    None, "", "  ", "Hello, World!", "hello,\t world!", "a<|endoftext|>b <|endoftext|>", "<|STARTOFTEXT|>", "it's 1234 o'clock",
    "été Å Å", "x y z \x1c w \x85 v", "́ begins with a mark", "ΟΔΟΣ ΣΑΣ", "漢字かな 交じり文", "🙂🙃 ok",
    "word " * 5000, "a" * 3000, "Hello, World!", None,
]


def definition(name):
    with open(os.path.join(FOLDER, name), "rb") as file:
        return file.read()


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("name, by_words", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_counts_equal_the_tokenizers(spark, tmp_path, name, by_words):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").withColumn("digest", F.lit("own column"))
    path = os.path.join(FOLDER, name)
    if name.endswith(".json"):
        whole = Tokenizer.from_file(path)
        lengths = [len(whole.encode(x or "", add_special_tokens=False).ids) for x in TEXTS]
    else:
        whole = sentencepiece.SentencePieceProcessor(model_file=path)
        lengths = [len(whole.encode(x or "")) for x in TEXTS]
    got = token_counts.count_tokens(docs, str(tmp_path / "cache"), definition(name), by_words).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == lengths
    assert [r.n_bytes for r in got] == [len((x or "").encode()) for x in TEXTS]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("sent", [0, 1 << 20])
def test_only_new_texts_are_encoded_and_stored(spark, tmp_path, monkeypatch, sent):
    monkeypatch.setattr(token_counts, "SENT_DIGESTS", sent)
    cache = str(tmp_path / "cache")
    docs = lambda texts: spark.createDataFrame([(1, x) for x in texts], "doc_id bigint, text string")
    words = definition("word_bpe_49k.json")
    stored = lambda: spark.read.parquet(f"{cache}/*").count()
    assert token_counts.count_tokens(docs(["a b", "a  b", "c", None]), cache, words, by_words=True).count() == 4
    assert stored() == 3
    got = token_counts.count_tokens(docs(["c", "d e f", "a b "]), cache, words, by_words=True)
    assert sorted(r.n_tokens for r in got.collect()) == [1, 2, 3] and stored() == 4
    # a stored count is taken as it stands, so the texts it belongs to aren't encoded again
    digest = docs(["never encoded"]).select(token_counts.content_digest(F.col("text"), True).alias("digest"), F.lit(77).cast("bigint").alias("n_tokens"))
    digest.write.mode("append").parquet(f"{cache}/{token_counts.hashlib.sha256(words).hexdigest()}")
    assert token_counts.count_tokens(docs(["never encoded"]), cache, words, by_words=True).first().n_tokens == 77
    assert token_counts.count_tokens(docs([]), cache, words, by_words=True).count() == 0
