"""How far the vocabulary of each source departs from its language and from the language's other sources.

Terms are counted in a single pass over the texts. Each task counts into a block in memory; a full block leaves
as a run sorted by term. The runs are dealt over shards by a hash of language and term, Spark's sort merges each
shard's runs, and a sweep over them writes one posting list per term: how often each source has it.

Shares are whole numbers, in billionths, of counts plus one. Two sources are compared as if they had no term at
all, which takes their totals only. Then corrections are added: for terms that one of them has, by
how often terms occur equally often in a source, and for terms that both have, from the posting lists.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcast.llm.tables import kept
from snapcast.sources.tables import read_table

BLOCK_TERMS = 400_000
SLICE_BYTES = 1 << 20
BILLION = 1_000_000_000
# Lower-case letters and all bytes of characters beyond ASCII stay, everything else separates terms.
TERM_BYTES = bytes(x if x > 127 or 97 <= x <= 122 else 32 for x in range(256))

RUN = "lang int, term string, `group` int, n bigint, docs bigint"
POSTINGS = "lang int, term string, total bigint, `group` array<int>, n array<bigint>"


def term_lists(text: bytes):
    """The terms of a UTF-8 text in order, in lists from about a megabyte of text each."""
    plain, start = text.lower().translate(TERM_BYTES), 0
    while start < len(plain):
        end = plain.find(b" ", start + SLICE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def sorted_run(langs: np.ndarray, counts: dict[int, Counter], docs: dict[int, Counter]) -> pa.Table:
    """One block of counts as rows sorted by language, term and group."""
    group = np.repeat(np.fromiter(counts, np.int32), [len(x) for x in counts.values()])
    columns = [
        pa.array(langs[group]),
        pa.array([term for x in counts.values() for term in x], pa.binary()).cast(pa.string()),
        pa.array(group),
        pa.array([n for x in counts.values() for n in x.values()], pa.int64()),
        pa.array([docs[g][term] for g, x in counts.items() for term in x], pa.int64()),
    ]
    run = pa.table(columns, ["lang", "term", "group", "n", "docs"])
    return run.sort_by([("lang", "ascending"), ("term", "ascending"), ("group", "ascending")])


def term_runs(texts: DataFrame, langs: np.ndarray) -> DataFrame:
    """Sorted runs of term counts from ``texts`` (group, text); ``langs`` has each group's language."""

    def count(batches):
        counts, docs, size = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for k, group in enumerate(batch.column(0).to_pylist()):
                before, seen = len(counts[group]), set()
                for terms in term_lists(batch.column(1)[k].as_buffer().to_pybytes()):
                    counts[group].update(terms)
                    seen.update(terms)
                docs[group].update(seen)
                size += len(counts[group]) - before
                if size > BLOCK_TERMS:
                    yield from sorted_run(langs, counts, docs).to_batches(10_000)
                    counts, docs, size = defaultdict(Counter), defaultdict(Counter), 0
        if size:
            yield from sorted_run(langs, counts, docs).to_batches(10_000)

    return texts.mapInArrow(count, RUN)


def posting_lists(rows: pa.Table, least_docs: int) -> pa.Table:
    """One row per term of the merged ``rows`` that at least ``least_docs`` texts of its language have."""
    lang, group, n, docs = (rows[c].to_numpy() for c in ("lang", "group", "n", "docs"))
    term = rows["term"].combine_chunks()
    new_term = np.ones(len(lang), bool)
    new_term[1:] = (lang[1:] != lang[:-1]) | pc.not_equal(term[1:], term[:-1]).to_numpy(zero_copy_only=False)
    new_entry = new_term.copy()
    new_entry[1:] |= group[1:] != group[:-1]
    terms, entries = np.flatnonzero(new_term), np.flatnonzero(new_entry)
    wanted = np.add.reduceat(docs, terms) >= least_docs
    chosen = wanted[np.cumsum(new_term)[entries] - 1]
    sizes = np.diff(np.searchsorted(entries, terms), append=len(entries))[wanted]
    edges = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return pa.table({
        "lang": lang[terms][wanted],
        "term": term.take(pa.array(terms[wanted])),
        "total": np.add.reduceat(n, terms)[wanted],
        "group": pa.ListArray.from_arrays(edges, pa.array(group[entries][chosen])),
        "n": pa.ListArray.from_arrays(edges, pa.array(np.add.reduceat(n, entries)[chosen])),
    })


def merged_runs(runs: DataFrame, least_docs: int) -> DataFrame:
    """Posting lists of all terms that enough texts of a language have."""

    def merge(batches):
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            last = rows.slice(rows.num_rows - 1).to_pylist()[0]
            same = pc.and_(pc.equal(rows["lang"], last["lang"]), pc.equal(rows["term"], last["term"]))
            cut = rows.num_rows - pc.sum(same).as_py()
            rest = rows.slice(cut)
            if cut:
                yield from posting_lists(rows.slice(0, cut), least_docs).to_batches()
        if rest is not None:
            yield from posting_lists(rest, least_docs).to_batches()

    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "group")
    return shards.mapInArrow(merge, POSTINGS)


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count in billionths, a whole number."""
    return F.call_function("div", F.lit(BILLION) * (n + 1), F.greatest(total + terms, F.lit(1))) + 1


def departure(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shared_term_corrections(postings: DataFrame, sizes: np.ndarray) -> DataFrame:
    """``group``, ``other`` and ``value``: what the terms that both groups have add to their comparison beyond what
    each of them adds when the other lacks it. ``sizes`` has each group's total plus the number of terms."""

    def correct(batches):
        sums: dict[int, int] = defaultdict(int)
        for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(0)).to_numpy())
            group, n = (c.flatten().to_numpy().astype(np.int64) for c in batch.columns)
            p, absent = BILLION * (n + 1) // sizes[group] + 1, BILLION // sizes[group] + 1
            for step in range(1, int(np.bincount(row).max(initial=0))):
                first = np.flatnonzero(row[step:] == row[:-step])
                for a, b in ((first, first + step), (first + step, first)):
                    value = (p[a] - p[b]) ** 2 // p[b] - (p[a] - absent[b]) ** 2 // absent[b]
                    value += (absent[a] - absent[b]) ** 2 // absent[b] - (absent[a] - p[b]) ** 2 // p[b]
                    pairs, place = np.unique(group[a] * len(sizes) + group[b], return_inverse=True)
                    added = np.zeros(len(pairs), np.int64)
                    np.add.at(added, place, value)
                    for pair, x in zip(pairs.tolist(), added.tolist()):
                        sums[pair] += x
        pairs = np.fromiter(sums, np.int64, len(sums))
        columns = [pa.array(pairs // len(sizes), pa.int32()), pa.array(pairs % len(sizes), pa.int32()), pa.array(sums.values(), pa.int64())]
        yield pa.record_batch(columns, ["group", "other", "value"])

    return postings.select("group", "n").mapInArrow(correct, "`group` int, other int, value bigint")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank for every language and source that occur together in ``docs``
    (lang, source, text).

    A term is a run of letters A-Z (in either case) and characters beyond ASCII. A language keeps those that at least
    ``least_docs`` of its rows have. Part ``pair`` compares the source with each other source of the language over all
    kept terms; part ``term`` lists its ``top`` terms that are more frequent there than in the language. Equal
    values are ranked by item. Nulls in any column count as empty, repeated rows each count, and a source without kept
    terms is compared like any other. An empty table gives no rows.

    The table of sources goes to every task. It stays small next to the result, which has a row for each pair of them.
    """
    spark = docs.sparkSession
    clean = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    names = sorted((r.lang, r.source) for r in clean.select("lang", "source").distinct().collect())
    languages = sorted({lang for lang, _ in names})
    langs = np.array([languages.index(lang) for lang, _ in names], np.int32)
    groups = [(k, int(langs[k]), *names[k]) for k in range(len(names))]
    groups = F.broadcast(spark.createDataFrame(groups, "`group` int, lang_id int, lang string, source string"))

    postings = kept(merged_runs(term_runs(clean.join(groups, ["lang", "source"]).select("group", "text"), langs), least_docs))
    entries = postings.select("lang", "term", "total", F.explode(F.arrays_zip("group", "n")).alias("x")).select("lang", "term", "total", "x.*")
    by_group = {r.group: r.n for r in entries.groupBy("group").agg(F.sum("n").alias("n")).collect()}
    by_lang = {r.lang: r for r in postings.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("n")).collect()}
    totals = [
        (k, int(x), by_group.get(k, 0), *((by_lang[x].n, by_lang[x].terms) if x in by_lang else (0, 0))) for k, x in enumerate(langs)
    ]
    totals = spark.createDataFrame(totals, "`group` int, lang int, size bigint, lang_size bigint, terms bigint")
    sizes = np.array([max(1, r.size + r.terms) for r in totals.collect()], np.int64)
    totals = F.broadcast(totals)

    rated = entries.drop("lang").join(totals, "group")
    p, q = share(F.col("n"), F.col("size"), F.col("terms")), share(F.col("total"), F.col("lang_size"), F.col("terms"))
    own_terms = rated.select("group", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    own_terms = own_terms.select("group", "part", "item", departure(F.col("p"), F.col("q")).alias("value"))

    absent = share(F.lit(0), F.col("size"), F.col("terms"))
    one = totals.select("group", "lang", "terms", absent.alias("absent"))
    other = one.select(F.col("group").alias("other"), "lang", F.col("absent").alias("other_absent"))
    pairs = one.join(F.broadcast(other), "lang").where(F.col("group") != F.col("other"))
    neither = departure(F.col("absent"), F.col("other_absent"))
    levels = rated.groupBy("group", p.alias("p")).agg(F.count("*").alias("times")).join(F.broadcast(pairs), "group")
    back = departure(F.col("other_absent"), F.col("absent"))
    parts = [
        pairs.select("group", "other", (F.col("terms") * neither).alias("value")),
        levels.select("group", "other", (F.col("times") * (departure(F.col("p"), F.col("other_absent")) - neither)).alias("value")),
        levels.select(F.col("other").alias("group"), F.col("group").alias("other"), (F.col("times") * (departure(F.col("other_absent"), F.col("p")) - back)).alias("value")),
        shared_term_corrections(postings, sizes),
    ]
    compared = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    compared = compared.groupBy("group", "other").agg(F.sum("value").alias("value"))
    other_names = groups.select(F.col("group").alias("other"), F.col("source").alias("item"))
    compared = compared.join(other_names, "other").select("group", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("group").orderBy(F.desc("value"), "item")
    own_terms = own_terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    ranked = compared.withColumn("rank", F.row_number().over(order)).unionByName(own_terms)
    return ranked.join(groups, "group").select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source of the documents departs from its language and from the other sources."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
