"""The source audit against a plain count of every term in every text."""

import random
import re
from collections import Counter

import pytest

from snapcast.llm import divergence


def expected(rows, least_docs, top):
    """lang, source, part, item, value, rank by the definition: shares in billionths of counts plus one."""
    rows = [tuple(x or "" for x in row) for row in rows]
    terms = [[x.translate({k: k + 32 for k in range(65, 91)}) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)] for *_, text in rows]
    out = []
    for lang in {row[0] for row in rows}:
        docs = Counter(t for row, found in zip(rows, terms) if row[0] == lang for t in set(found))
        kept = [t for t in docs if docs[t] >= least_docs]
        counts = {None: Counter()}
        for row, found in zip(rows, terms):
            if row[0] == lang:
                counts.setdefault(row[1], Counter()).update(t for t in found if docs[t] >= least_docs)
                counts[None].update(t for t in found if docs[t] >= least_docs)
        p = {g: {t: 1 + 10**9 * (c[t] + 1) // (c.total() + len(kept)) for t in kept} for g, c in counts.items()}
        for g in counts.keys() - {None}:
            pairs = {h: sum((p[g][t] - p[h][t]) ** 2 // p[h][t] for t in kept) for h in counts if h not in (g, None)}
            own = {t: (p[g][t] - p[None][t]) ** 2 // p[None][t] for t in kept if counts[g][t] and p[g][t] > p[None][t]}
            for part, values, most in (("pair", pairs, len(pairs)), ("term", own, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, g, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def made_up_rows(seed, number):
    some = random.Random(seed)
    words = ["Ab", "ab", "cd", "élan", "ÉLAN", "x", "naïve", "zz9q", "Ωmega", "don't", "e-f"] + [a + b for a in "bcdfg" for b in "aeiou"]
    rows = [(some.choice(["de", "en"]), some.choice("pqrs"), " ".join(some.choices(words, k=some.randrange(12)))) for _ in range(number)]
    # made-up odd rows: nulls, blanks, a source without terms, repeated rows and a text longer than a slice
    return rows + [(None, "p", "ab ab"), ("de", None, None), ("de", "empty", "12 !"), ("fr", "only", ""), *rows[:9], ("en", "p", "cd, ab\n" * 200)]


@pytest.mark.parametrize("block", [5, 400_000])
def test_audit_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "SLICE_BYTES", 64)
    rows = made_up_rows(block, 150)
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as n", "2 as `group`")
    got = divergence.source_divergence(docs, least_docs=3, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 3, 4)


def test_terms_that_few_texts_have_leave_every_source_alike(spark):
    docs = spark.createDataFrame([("en", "a", "one one one"), ("en", "b", "two")], "lang string, source string, text string")
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_empty_table_has_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
