"""Each text operator on small made-up rows against a brute-force version or a known answer."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from snapcast.llm import contamination, language, near_copies, neighbours, ngram_model, packing, quality, secrets, tool_calls, url_rules, words

WORDS = [a + b for a in "ba ce di fo gu ha ke li mo nu".split() for b in "ran sel tim vok zur pen lad".split()]
ODD = [None, "", " ", "a", "a"]


def texts(seed: int, count: int, size: int = 60) -> list[str]:
    some = random.Random(seed)
    return [" ".join(some.choices(WORDS, k=size)) for _ in range(count)]


def documents(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")


def test_near_copies_share_a_group_and_others_do_not(spark):
    base = texts(1, 40, 200)
    near = [" ".join(t.split()[:100] + ["new"] + t.split()[101:]) for t in base[:20]]
    half = [" ".join(t.split()[:100] + u.split()[100:]) for t, u in zip(base[20:30], base[30:])]
    rows = base + near + half + base[:5] + ODD
    groups = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(documents(spark, rows)).collect()}
    assert len(groups) == len(rows)
    assert all(groups[40 + k] == k for k in range(20)) and all(groups[70 + k] == k for k in range(5))
    assert all(groups[k] == k for k in range(20, 40)) and all(groups[60 + k] == 60 + k for k in range(10))
    assert [groups[75 + k] for k in range(5)] == [75, 75, 77, 78, 78]


def test_copies_are_found_among_many_texts_with_one_passage(spark):
    passage, ends = texts(21, 1, 140)[0], texts(22, 60, 60)
    rows = [f"{passage} {end}" for end in ends]
    rows += [" ".join(t.split()[:-12]) + " " + " ".join(["new"] * 12) for t in rows[20:50]]
    packed = near_copies.packed_words.func(pa.array(rows)).to_pylist()
    whole = list(range(len(rows)))
    for k in range(len(rows)):
        for j in range(k):
            if whole[j] != whole[k] and near_copies.aligned_similarity(packed[j], packed[k]) >= 0.8:
                low, high = sorted((whole[j], whole[k]))
                whole = [low if x == high else x for x in whole]
    assert len(set(whole)) == 60
    one_bucket = spark.createDataFrame([(k, [1], False) for k in range(len(rows))], "id bigint, bands array<bigint>, short boolean")
    texts_by_id = spark.createDataFrame(list(enumerate(rows)), "id bigint, text string")
    groups = {r.node: r.component for r in near_copies.alike_groups(one_bucket, texts_by_id).collect()}
    assert [groups.get(k, k) for k in range(len(rows))] == whole


def test_alignment_counts_the_longest_common_subsequence():
    some = random.Random(2)
    for _ in range(50):
        a, b = ([some.randrange(4) for _ in range(some.randrange(12))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert near_copies.shared_in_order(a, b, 99) == best[-1, -1]


def test_passages_are_found_with_a_few_edits(spark):
    item = texts(3, 1, 25)[0]
    edited = item[:50].upper() + "x" + item[50:90] + item[92:]
    rows = ["é " + item, "start " + edited + " end", texts(4, 1)[0], *ODD]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    found = {r.doc_id: r for r in contamination.find_passages(documents(spark, rows), items).collect()}
    assert set(found) == {0, 1} and found[0].start == 2 and found[0].end == 2 + len(item) and found[0].edits == 0
    assert found[1].edits == 3
    assert contamination.without_passages(documents(spark, rows), items).count() == len(rows) - 2


def test_short_items_are_found_between_word_borders(spark):
    # Made-up items: of 10 bytes, of a single word, beyond ASCII, and two with the same text.
    items = {1: "Ab cd, ef?", 2: "zurpen", 3: "ärger", 4: "zurpen", 5: " "}
    rows = ["é AB\ncd, ef? x", "zurpen zurpens xzurpen,zurpen", "Verärger ärger", "ab cd ef", *ODD]
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    got = sorted((r.doc_id, r.item_id, r.start, r.end) for r in contamination.find_passages(documents(spark, rows), table).collect())
    want = [(0, 1, 2, 12), (2, 3, 9, 14)] + [(1, k, a, a + 6) for k in (2, 4) for a in (0, 23)]
    assert got == sorted(want)


def test_packing_is_gapless_and_close_to_full(spark):
    some = random.Random(5)
    lengths = [some.choice([some.randint(1, 100), 40, 100]) for _ in range(2000)] + [None, 0]
    items = spark.createDataFrame([(x, "own") for x in lengths], "length int, `before` string")
    rows = packing.pack(items, 100).collect()
    assert len(rows) == 2002 and sum(r.sequence_id is None for r in rows) == 2
    bins: dict = {}
    for r in rows:
        if r.length:
            bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0 and sum(places[-1]) <= 100
    assert len(bins) <= 1.1 * sum(x or 0 for x in lengths) / 100
    assert packing.pack(items.limit(0), 100).count() == 0


def test_token_ids_equal_the_tokenizers(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = ["It's 5, no?  Two\n\n lines. ", "\u3000wide \u00a0space", "long " * 1500, *texts(6, 3), *ODD]
    plain = Tokenizer.from_file(path)
    got: dict = {}
    for r in packing.document_pieces(documents(spark, rows)).orderBy("doc_id", "piece").collect():
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.length <= 1024
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {k: plain.encode(t or "", add_special_tokens=False).ids + [2] for k, t in enumerate(rows)}


def test_secrets_match_the_patterns_and_random_strings(spark):
    # Made-up credentials; the ordinary identifier is made of words like those in the training texts.
    rows = ["token=token=abcdefg", "\U0001f600 password: 'hunter22'", "key dQw4w9WgXcQzT7u1LpR0aZxYb2 baran_cesel_ditim_fovok", *ODD]
    docs = documents(spark, rows)
    model = secrets.train(secrets.labelled_strings(documents(spark, texts(7, 300))))
    found = secrets.find_secrets(docs, model)
    spans = {r.doc_id: [(s.start, secrets.KINDS[s.rank], s.end) for s in r.secrets] for r in found.collect()}
    assert spans[0] == [(0, "assign", 19)] and spans[1] == [(2, "assign", 21)] and spans[2] == [(4, "random", 30)]
    assert all(not spans[k] for k in range(3, 8))
    clean = found.select("doc_id", secrets.redacted(found["text"], found["secrets"]).alias("t"))
    assert {r.doc_id: r.t for r in clean.collect()}[2] == "key [secret] baran_cesel_ditim_fovok"


def test_many_secrets_are_replaced_in_one_text(spark):
    # Made-up credentials, so many that the text is read by characters, next to a text with few.
    rows = [" é".join(f"token={k:08d}" for k in range(n)) + end for n, end in ((3, ""), (60, " ok"), (3000, "ü"))]
    found = secrets.find_secrets(documents(spark, rows), [0.0] * 95 * 95)
    got = {r.doc_id: r.t for r in found.select("doc_id", secrets.redacted(found["text"], found["secrets"]).alias("t")).collect()}
    assert got == {k: re.sub("token=[0-9]+", "[secret]", text) for k, text in enumerate(rows)}


def test_long_words_give_the_same_letter_sequences(spark):
    words = ["äbc", "xyz" * 30, "a"]
    got = documents(spark, words).select("text", language.sequences(language.F.col("text")).alias("s")).collect()
    assert all(r.s == [r.text[max(0, k - 4) : k] for k in range(1, len(r.text) + 1)] for r in got)


def test_the_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame([("block", "net", "/"), ("allow", "a.net", "/x/"), ("block", None, "/")], "verdict string, host string, path string")
    urls = ["http://B.a.net/x/1?q", "http://a.net/y", "http://ba.net/x/", "http://net.org/", None, "a.net/x/"]
    pages = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "id int, url string, stack int")
    got = {r.id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("b.a.net", "a.net/x/", "allow"), 1: ("a.net", "net/", "block"), 2: ("ba.net", "net/", "block"),
        3: ("net.org", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"),
    }


def test_neighbours_agree_with_brute_force(spark):
    vectors = np.random.default_rng(8).normal(size=(600, 8)).round(3)
    vectors[:30] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest(neighbours.build_index(table, 5), table.where("vec_id % 50 = 0"), 5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    right = 0
    for q in range(0, 600, 50):
        order = sorted((k for k in range(600) if k != q), key=lambda k: (-round(float(vectors[k] @ vectors[q]), 9), k))[:5]
        right += len(set(order) & set(got[q].values()))
    assert set(got) == set(range(0, 600, 50)) and right >= 0.9 * 60


def test_word_baseline_is_exact_with_and_without_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "FREQUENT_WORDS", 20)
    rows = texts(9, 30) + ODD
    docs = documents(spark, rows)
    tokens = [re.findall(r"[^ \t-\r]+", t or "") + [None] for t in rows]
    counts: dict = {}
    for t in (t for some in tokens[:20] for t in some):
        counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    for r in ngram_model.score_texts(docs, docs.where("doc_id < 20")).collect():
        want = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens[r.doc_id])
        assert r.base_score == pytest.approx(want) and r.n_tokens == len(tokens[r.doc_id]) and r.score < 0


def test_languages_of_unknown_words_follow_their_endings(spark):
    samples = [("walking talking singing", "en")] * 3 + [("machen lachen suchen", "de")] * 3 + [(None, "de"), ("x", None)]
    languages, table = language.train(spark.createDataFrame(samples, "text string, lang string"))
    rows = ["hiking", "kochen", "123", *ODD[:3]]
    got = {r.doc_id: r.lang_pred for r in language.predict(documents(spark, rows), languages, table).collect()}
    assert languages == ["de", "en"] and [got[k] for k in range(6)] == ["en", "de", "und", "und", "und", "und"]


def test_classifier_separates_shouting_from_prose(spark):
    plain = texts(10, 120)
    rows = [(t, 1) for t in plain] + [(t.upper(), 0) for t in plain] + [(None, 1), ("x", None)]
    weights = quality.train(spark.createDataFrame(rows, "text string, label int"), parts=2)
    fresh = texts(11, 40)
    docs = documents(spark, fresh + [t.upper() for t in fresh] + ODD)
    got = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(weights, docs["text"])).collect()}
    assert min(got[k] for k in range(40)) > max(got[k] for k in range(40, 80)) and 0 <= got[80] <= 1


def test_calls_are_ordered_checked_and_linked(spark):
    # Made-up tool calls: a chain, a circle and arguments that are no JSON.
    calls = [(1, "a", None, "add", '{"y": 2, "x": 1}'), (1, "b", "a", "add", '{"x": "1"}'), (1, "c", "b", "none", "no json"), (1, "d", "e", "add", "{}"), (1, "e", "d", "add", "{}")]
    calls = spark.createDataFrame(calls, "conv_id int, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([("a", "3"), ("b", "4")], "call_id string, result string")
    parameters = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "tool string, parameter string, kind string, required boolean")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, parameters).collect()}
    assert [got[k].step for k in "abcde"] == [0, 1, 2, None, None]
    assert got["a"].message == '{"arguments":{"x":1,"y":2},"call_id":"a","result":"3","tool":"add"}' and not got["a"].problems
    assert got["b"].problems == ["missing y", "mistyped x"]
    assert got["c"].problems == ["arguments are no object", "no result", "unknown tool"]
    assert "circle of calls" in got["d"].problems


def expected_steps(needs):
    steps = {}
    while True:
        new = {k: max((steps[x] + 1 for x in v), default=0) for k, v in needs.items() if k not in steps and all(x in steps for x in v)}
        if not new:
            return {k: steps.get(k) for k in needs}
        steps |= new


def test_steps_follow_everything_a_call_needs(spark):
    # Made-up dependencies: chains of 1 to 40 calls, calls that need several, circles and calls that need one.
    some = random.Random(17)
    needs = {f"{n}c{k}": {f"{n}c{k - 1}"} if k else set() for n in (1, 2, 5, 10, 40) for k in range(n)}
    needs |= {f"d{k}": {f"d{some.randrange(k)}" for _ in range(some.randrange(4))} if k else set() for k in range(40)}
    needs |= {f"o{k}": {f"o{(k + 1) % 5}"} for k in range(5)} | {"self": {"self"}, "into": {"o1", "d3"}, "after": {"into"}, "tail": {"o2"}}
    calls = spark.createDataFrame([(k,) for k in [*needs, "5c1", None]], "call_id string")
    pairs = spark.createDataFrame([(k, x) for k, v in needs.items() for x in v] + [("d0", "missing"), ("d1", None), (None, "d1")], "call_id string, after string")
    got = {r.call_id: r.step for r in tool_calls.call_steps(calls, pairs).collect()}
    assert got == expected_steps(needs)


def test_equal_numbers_are_written_alike(spark):
    # Made-up arguments: one number written in several ways, a text that looks like one, and a number beyond 64 bits.
    written = ['{"n": 1e2}', '{"n": 100.0}', '{"n": 100}', '{"n": "a:1.0,\\"[2.0]"}', '{"n": 123456789012345678901}']
    calls = spark.createDataFrame([(1, str(k), None, "t", x) for k, x in enumerate(written)], "conv_id int, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([(str(k), "r") for k in range(5)], "call_id string, result string")
    parameters = spark.createDataFrame([("t", "n", "integer", True)], "tool string, parameter string, kind string, required boolean")
    got = {int(r.call_id): r for r in tool_calls.link_tool_calls(calls, results, parameters).collect()}
    assert [got[k].message.split(',"call_id"')[0] for k in range(4)] == ['{"arguments":{"n":100}'] * 3 + ['{"arguments":{"n":"a:1.0,\\"[2.0]"}']
    assert got[3].problems == ["mistyped n"] and got[4].problems == []


def test_sketches_find_pairs_at_the_limit():
    some = random.Random(12)
    found = 0
    for k in range(60):
        words = [f"{k}w{some.random()}" for _ in range(250)]
        other = words[:230] + [f"{k}v{some.random()}" for _ in range(20)]
        bands = near_copies.bands_of.func(pa.array([" ".join(words), " ".join(other)])) if hasattr(near_copies.bands_of, "func") else None
        a, b = (set(x) for x in bands.to_pylist())
        found += bool(a & b)
    assert found >= 59


@pytest.mark.parametrize("size, changed", [(49, 5), (94, 10)])
def test_sketches_find_shorter_pairs_at_exactly_the_limit(size, changed):
    some = random.Random(13)
    rows = []
    for k in range(1000):
        words = [f"{k}w{some.random()}" for _ in range(size)]
        rows += [" ".join(words), " ".join(words[:-changed] + [f"{k}v{some.random()}" for _ in range(changed)])]
    packed = near_copies.packed_words.func(pa.array(rows[:2])).to_pylist()
    assert near_copies.aligned_similarity(*packed) == 0.8
    bands = [set(x) for x in near_copies.bands_of.func(pa.array(rows)).to_pylist()]
    assert sum(not a & b for a, b in zip(bands[::2], bands[1::2])) <= 2


def test_every_pair_of_short_texts_is_found(spark):
    some = random.Random(16)
    rows = []
    for k in range(400):
        words = [f"{k}w{some.random()}" for _ in range(13)]
        rows += [" ".join(words), " ".join([*words[:-1], "new"])]
    groups = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(documents(spark, rows)).collect()}
    assert near_copies.aligned_similarity(*near_copies.packed_words.func(pa.array(rows[:2])).to_pylist()) == 0.8
    assert groups == {k: k - k % 2 for k in range(800)}


def test_different_texts_with_one_id_all_stay(spark):
    a, b, c = texts(14, 3, 120)
    near = " ".join(c.split()[:60] + ["new"] + c.split()[61:])
    rows = [(1, a), (1, b), (1, b), (2, c), (3, near), (3, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (1, b), (2, c), (None, a)], key=str)


def test_rare_languages_are_learned_beside_frequent_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language, "TRAIN_TEXTS", 50)
    # Made-up texts: two frequent languages and one with 12 documents, its words those of the first, reversed.
    some = random.Random(15)
    rare = [w[::-1] for w in WORDS]
    rows = [(k, " ".join(some.choices(WORDS[:35] if k % 2 else WORDS[35:], k=20)), "odd" if k % 2 else "even") for k in range(3000)]
    rows += [(3000 + k, " ".join(some.choices(rare, k=20)), "rare") for k in range(12)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.lang_pred for r in language.document_languages(spark, str(tmp_path)).collect()}
    assert all(got[k] == lang for k, _, lang in rows)


def test_unknown_words_are_read_in_full(spark):
    # Made-up clauses without spaces; the last letters of the first two, and all of the third, are in no sample.
    samples = [("abcabcabc abcab", "one")] * 3 + [("defdefdef", "two")] * 3
    languages, table = language.train(spark.createDataFrame(samples, "text string, lang string"))
    rows = ["abcabcxyzxyz", "defdefxyzxyz", "\u0436\u0437\u0438", "12"]
    got = {r.doc_id: r.lang_pred for r in language.predict(documents(spark, rows), languages, table).collect()}
    assert [got[k] for k in range(4)] == ["one", "two", "one", "und"]


def test_hashing_takes_little_memory_beside_the_texts():
    texts = pa.array(["some words of a text " * 200] * 500)
    tracemalloc.start()
    hashes, starts = words.word_hashes(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == starts[-1] == 500 * 1000
    assert most < 2 * hashes.nbytes + 20e6


def test_packing_plan_needs_no_rows_from_python(spark):
    items = spark.range(50).selectExpr("id", "id % 7 * 100 as length")
    plan = packing.pack(items)._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan
    empty = packing.pack(items.where("length < 0"))
    assert (empty.count(), empty.columns) == (0, ["id", "length", "sequence_id", "offset"])
