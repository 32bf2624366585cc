"""Approximate nearest neighbours by inner product, from one small-world graph per shard of vectors.

A graph has layers: every vector is in the lowest, one in sixteen of a layer is in the next. A layer is a
flat array with up to 32 neighbours per vector. Vectors join a layer in doubling batches: each batch
searches the graph so far, links to near vectors that are not near each other, and is linked back.
Searches walk all queries of a block through the graph together. Vectors of unequal length get
one more component that makes them equally long, which leaves inner products with queries as they are.

Equal vectors are one entry of the graph with the smallest ids of its rows, as many as a result can hold,
so copies crowd out nothing. Every query block visits every shard; the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcast.llm.tables import kept
from snapcast.sources.tables import read_table

LINKS = 32
SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048
BREADTH = 96
LAYER_SHARE = 16


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``breadth`` nearest vectors found for each query and their inner products, best first; -1 fills up.
    ``entries`` has the vectors each query starts from."""
    found, near = [], []
    for first in range(0, len(queries), 256):
        some, ids = queries[first : first + 256], entries[first : first + 256]
        rows = np.arange(len(some))[:, None]
        seen = np.zeros((len(some), len(vectors) + 1), bool)
        seen[rows, ids] = True
        ids = np.pad(ids, ((0, 0), (0, max(0, breadth - ids.shape[1]))), constant_values=-1)
        score = np.where(ids >= 0, np.einsum("qkd,qd->qk", vectors[ids], some), -np.inf)
        done = ids < 0
        while True:
            open_score = np.where(done, -np.inf, score)
            pick = np.argpartition(-open_score, min(3, open_score.shape[1] - 1), axis=1)[:, :4]
            active = open_score[rows, pick] > -np.inf
            if not active.any():
                break
            done[rows, pick] = True
            new = np.where(active[:, :, None], links[ids[rows, pick]], -1).reshape(len(some), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            seen[:, -1] = False
            gain = np.full(new.shape, -np.inf, score.dtype)
            at = np.nonzero(new >= 0)
            gain[at] = np.einsum("nd,nd->n", vectors[new[at]], some[at[0]])
            ids, score = np.concatenate([ids, new], axis=1), np.concatenate([score, gain], axis=1)
            done = np.concatenate([done, new < 0], axis=1)
            best = np.argpartition(-score, breadth - 1, axis=1)[:, :breadth]
            ids, score, done = ids[rows, best], score[rows, best], done[rows, best]
        order = np.argsort(-score, axis=1, kind="stable")
        found.append(ids[rows, order])
        near.append(score[rows, order])
    return np.concatenate(found), np.concatenate(near)


def spread_links(vectors: np.ndarray, owners: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """For each owner, up to ``keep`` of its candidates ``near`` (nearest first, -1 for none): those that are
    nearer to the owner than to any chosen before, then the nearest of the rest."""
    out = np.full((len(owners), keep), -1, np.int32)
    for first in range(0, len(owners), 512):
        ids = near[first : first + 512]
        points = vectors[ids]
        valid = ids >= 0
        to_owner = np.einsum("qkd,qd->qk", points, vectors[owners[first : first + 512]])
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            blocked = (chosen & (between[:, k] > to_owner[:, k, None])).any(axis=1)
            chosen[:, k] = valid[:, k] & ~blocked & (chosen.sum(axis=1) < keep)
        rank = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :keep]
        out[first : first + 512, : rank.shape[1]] = np.take_along_axis(np.where(valid, ids, -1), rank, 1)
    return out


def add_back_links(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Link the neighbours of ``new`` vectors back to them, choosing again where there are too many."""
    target, source = links[new].ravel(), np.repeat(new, links.shape[1])
    target, source = target[target >= 0], source[target >= 0]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    for low in range(0, len(nodes), 4096):
        some, number = nodes[low : low + 4096], counts[low : low + 4096]
        wide = np.full((len(some), links.shape[1] + int(number.max())), -1, np.int64)
        wide[:, : links.shape[1]] = links[some]
        row = np.repeat(np.arange(len(some)), number)
        place = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        wide[row, links.shape[1] + place] = source[first[low] : first[low] + number.sum()]
        score = np.full(wide.shape, -np.inf, vectors.dtype)
        at = np.nonzero(wide >= 0)
        score[at] = np.einsum("nd,nd->n", vectors[wide[at]], vectors[some[at[0]]])
        order = np.argsort(-score, axis=1, kind="stable")[:, : 2 * links.shape[1]]
        links[some] = spread_links(vectors, some, np.take_along_axis(wide, order, 1), links.shape[1])


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The layers' neighbour arrays, lowest first. A layer holds the first vectors, up to its length."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LAYER_SHARE)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1, np.int32)
        done = min(size, 2 * LINKS)
        score = vectors[:done] @ vectors[:done].T
        np.fill_diagonal(score, -np.inf)
        near = np.argsort(-score, axis=1, kind="stable")[:, : done - 1]
        links[:done] = spread_links(vectors, np.arange(done), near, LINKS)
        while done < size:
            new = np.arange(done, min(size, 2 * done))
            near = search_graph(vectors, [links, *reversed(layers)], vectors[new], 2 * LINKS)[0]
            links[new] = spread_links(vectors, new, near, LINKS)
            add_back_links(vectors, links, new)
            done += len(new)
        layers.append(links)
    return layers[::-1]


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest vectors found for each query: down from the top layer, from the best of each to the next."""
    top = min(len(layers[-1]), 2 * LINKS)
    entries = np.tile(np.arange(top), (len(queries), 1))
    for links in layers[:0:-1]:
        entries = walk(vectors[: len(links)], links, queries, entries, 2 * LINKS)[0][:, :8]
        entries = np.where(entries >= 0, entries, entries[:, :1])
    return walk(vectors[: len(layers[0])], layers[0], queries, entries, max(breadth, entries.shape[1]))


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector is neither null nor zero and has only finite
    components."""
    rows = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~bad & F.exists("vector", lambda x: x != 0))


def build_index(rows: DataFrame, results: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per shard: the distinct vectors, the graph over them and their rows' ids, all as flat
    arrays. Vectors must have one length. ``results`` is the most neighbours a search may ask for."""
    rows = usable_vectors(rows, key, vector)
    shards = -(-max(1, rows.count()) // SHARD_VECTORS)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("rank") <= results + 1)
    entries = ranked.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))

    def build(table: pa.Table) -> pa.Table:
        vectors = np.stack(table["vector"].to_numpy())
        by_id = np.argsort([ids[0] for ids in table["ids"].to_pylist()])
        order = by_id[np.random.default_rng(0).permutation(len(by_id))]
        vectors, ids = vectors[order], table["ids"].take(pa.array(order)).combine_chunks()
        lengths = np.square(vectors).sum(axis=1)
        padded = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))]).astype(np.float32)
        layers = build_graph(padded)
        return pa.table({
            "shard": table["shard"][:1],
            "vectors": [vectors.tobytes()],
            "padding": [padded[:, -1].tobytes()],
            "layers": pa.array([[x.tobytes() for x in layers]], pa.list_(pa.binary())),
            "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64()))),
        })

    schema = "shard bigint, vectors binary, padding binary, layers array<binary>, ids array<array<bigint>>"
    sharded = entries.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return kept(sharded.groupBy("shard").applyInArrow(build, schema))


def nearest(index: DataFrame, queries: DataFrame, results: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score: up to ``results`` neighbours of each query by inner
    product, without the row that has the query's own id; ties go to the smaller id.

    Queries whose vector is null, zero or has null or non-finite components get no rows, and such vectors are not in the
    index. Repeated ids count once.
    """
    queries = usable_vectors(queries, key, vector).dropDuplicates(["id"])
    blocks = -(-max(1, queries.count()) // BLOCK_QUERIES)
    packed = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    shards = [r.shard for r in index.select("shard").collect()]
    pairs = packed.withColumn("shard", F.explode(F.array(*(F.lit(x) for x in shards)).cast("array<bigint>"))).join(index, "shard")

    def search(batches):
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                asked = np.array([q["vector"] for q in row["queries"]])
                names = np.array([q["id"] for q in row["queries"]])
                vectors = np.frombuffer(row["vectors"]).reshape(-1, asked.shape[1])
                padded = np.column_stack([vectors, np.frombuffer(row["padding"], np.float32)]).astype(np.float32)
                layers = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in row["layers"]]
                start = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
                found = search_graph(padded, layers, start, max(BREADTH, 2 * results))[0][:, : results + 8]
                query, place = np.nonzero(found >= 0)
                entry = found[query, place]
                score = (vectors[entry] * asked[query]).sum(axis=1)
                sizes = np.array([len(x) for x in row["ids"]])
                starts, ids = np.cumsum(sizes) - sizes, np.concatenate(row["ids"])
                times = sizes[entry]
                at = np.arange(times.sum()) + np.repeat(starts[entry] - np.cumsum(times) + times, times)
                query, near, score = names[np.repeat(query, times)], ids[at], np.repeat(score, times)
                other = query != near
                query, near, score = query[other], near[other], score[other]
                order = np.lexsort((near, -score, query))
                query, near, score = query[order], near[order], score[order]
                _, first, number = np.unique(query, return_index=True, return_counts=True)
                best = np.arange(len(query)) - np.repeat(first, number) < results
                yield pa.RecordBatch.from_pydict({"query_id": query[best], "vec_id": near[best], "score": score[best]})

    found = pairs.select("queries", "vectors", "padding", "layers", "ids").mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(build_index(rows, 20), rows.where("vec_id % 20 = 0"), 20)
