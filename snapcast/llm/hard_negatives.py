"""Hard negatives for contrastive training: rows of another label that lie almost as near to an anchor as its positives.

Components are rounded to whole numbers, so inner products are exact. They are dealt into buckets of similar length,
and large buckets into shards. For each coordinate a shard holds its vectors sorted by their value there, at unit length.

To find all rows whose inner product with an anchor reaches a bound, a shard needs only those at a small enough angle. Such
an angle leaves a range of values in each coordinate. The ranges in the anchor's largest coordinates are looked up in
the sorted lists and intersected, and what is left is verified by its exact inner product. The bound
comes from the anchor's best results in the shard with the longest vectors, which all anchors visit first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapcast.llm.tables import kept

SHARD_VECTORS = 8192
BLOCK_ANCHORS = 1024
FOCUS = 6
SCORED_AT_ONCE = 64
LOWEST, HIGHEST = -(1 << 62), 1 << 62

FOUND = "id bigint, band int, near bigint, score bigint"


def whole_vectors(rows: DataFrame, scale: int, key: str, label: str, vector: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` as floor(scale * x), one row per id. Rows with a null in any of them, or with a null or
    non-finite component, are left out."""
    rows = rows.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad)
    rows = rows.select("id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    first = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return first.select("id", "row.*")


def column_array(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    lists = batch.column(name)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.sqrt(np.square(vectors.astype(float)).sum(axis=1, keepdims=True))
    return vectors / np.maximum(lengths, 1e-300)


def build_shards(rows: DataFrame) -> DataFrame:
    """One row per shard: ids, labels and vectors as flat arrays, the sorted list of each coordinate and the greatest length."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    dealt = rows.withColumn("bucket", F.coalesce(F.floor(F.log(F.nullif(length, F.lit(0.0))) * 4), F.lit(-1)))
    sizes = [(r.bucket, -(-r.n // SHARD_VECTORS)) for r in dealt.groupBy("bucket").agg(F.count("*").alias("n")).collect()]
    sizes = [(bucket, sum(n for _, n in sizes[:k]), shards) for k, (bucket, shards) in enumerate(sizes)]
    sizes = F.broadcast(rows.sparkSession.createDataFrame(sizes, "bucket bigint, first bigint, shards bigint"))
    dealt = dealt.join(sizes, "bucket").withColumn("shard", F.col("first") + F.pmod(F.xxhash64("id"), F.col("shards")))

    def build(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks().to_batches()[0]
        vectors = column_array(rows, "vector")
        points = unit(vectors).T
        order = np.argsort(points, axis=1, kind="stable")
        return pa.table({
            "shard": rows.column("shard")[:1],
            "longest": [float(np.sqrt(np.square(vectors.astype(float)).sum(axis=1).max()))],
            "ids": [rows.column("id").to_numpy().tobytes()],
            "labels": pa.array([rows.column("label").to_pylist()], pa.list_(pa.string())),
            "vectors": [vectors.tobytes()],
            "places": [order.astype(np.int32).tobytes()],
            "values": [np.take_along_axis(points, order, 1).tobytes()],
        })

    schema = "shard bigint, longest double, ids binary, labels array<string>, vectors binary, places binary, values binary"
    return kept(dealt.groupBy("shard").applyInArrow(build, schema))


def feasible(direction: np.ndarray, cosine: float, places: np.ndarray, values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Places of all vectors at an angle with at least this cosine, and of some others: those that ``direction``'s largest coordinates don't rule out."""
    if cosine <= 0:
        return np.arange(len(points))
    focus = np.argsort(-np.abs(direction))[:FOCUS]
    own, reach = np.arccos(np.clip(direction[focus], -1, 1)), np.arccos(min(cosine, 1.0))
    low, high = np.cos(np.minimum(own + reach, np.pi)) - 1e-9, np.cos(np.maximum(own - reach, 0)) + 1e-9
    first = np.array([np.searchsorted(values[f], x, "left") for f, x in zip(focus, low)])
    last = np.array([np.searchsorted(values[f], x, "right") for f, x in zip(focus, high)])
    shortest = int(np.argmin(last - first))
    if 4 * np.prod((last - first) / max(1, len(points))) > 1:
        return np.arange(len(points))  # the lists narrow too little to be worth more than the inner products
    left = places[focus[shortest], first[shortest] : last[shortest]]
    for k in np.argsort(last - first)[1:]:
        value = points[left, focus[k]]
        left = left[(value >= low[k]) & (value <= high[k])]
    return left


def search_shard(shard: dict, anchors: pa.RecordBatch, same: bool, most: int):
    """Best rows of one shard for each anchor and band, as columns of FOUND."""
    ids, labels = np.frombuffer(shard["ids"], np.int64), np.array(shard["labels"], object)
    vectors = np.frombuffer(shard["vectors"], np.int64).reshape(len(ids), -1)
    points, exact = unit(vectors), vectors.astype(float)
    places = np.frombuffer(shard["places"], np.int32).reshape(-1, len(ids))
    values = np.frombuffer(shard["values"]).reshape(-1, len(ids))
    asked = column_array(anchors, "vector")
    in_doubles = float(np.abs(exact).max(initial=0)) * np.abs(asked.astype(float)).max(initial=0) * max(1, asked.shape[1]) < 2**53
    directions, sizes = unit(asked), np.sqrt(np.square(asked.astype(float)).sum(axis=1))
    of_label = {x: labels == x for x in set(shard["labels"])}
    none = np.zeros(len(ids), bool)
    lows, highs = anchors.column("low").to_pylist(), anchors.column("high").to_pylist()
    for k, (own, label) in enumerate(zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist())):
        if in_doubles and k % SCORED_AT_ONCE == 0:
            products = asked[k : k + SCORED_AT_ONCE].astype(float) @ exact.T
        if not lows[k]:
            continue
        bound = min(lows[k]) / max(sizes[k] * shard["longest"], 1e-300)
        at = feasible(directions[k], bound - 1e-9, places, values, points)
        alike = of_label.get(label, none)[at]
        at = at[(alike if same else ~alike) & (ids[at] != own)]
        score = products[k % SCORED_AT_ONCE, at].astype(np.int64) if in_doubles else vectors[at] @ asked[k]
        wanted = (score >= min(lows[k])) & (score <= max(highs[k]))
        at, score = at[wanted], score[wanted]
        order = np.lexsort((ids[at], -score))
        at, score = at[order], score[order]
        for band, (low, high) in enumerate(zip(lows[k], highs[k])):
            start, end = np.searchsorted(-score, -high, "left"), np.searchsorted(-score, -low, "right")
            for place in range(start, min(end, start + most)):
                yield own, band, int(ids[at[place]]), int(score[place])


def search(shards: DataFrame, anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """``id``, ``band``, ``near`` and ``score``: for each anchor and each of its bands (arrays low and high), the ``most`` best rows whose score
    lies from low to high, of the anchor's own label or else of all others."""
    blocks = -(-max(1, anchors.count()) // BLOCK_ANCHORS)
    packed = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "label", "vector", "low", "high")).alias("anchors"))
    low, high = shards.agg(F.coalesce(F.min("shard"), F.lit(0)), F.coalesce(F.max("shard"), F.lit(0))).first()
    # Spark takes arrays for short when it estimates sizes, so without the hint it may send a whole side to every task.
    pairs = packed.select("anchors", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("shard")).join(shards.hint("merge"), "shard").select("anchors", *shards.columns)

    def look(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                block = pa.RecordBatch.from_struct_array(batch.column("anchors")[k].values)
                shard = batch.slice(k, 1).select(batch.schema.names[1:]).to_pylist()[0]
                rows = np.array(list(search_shard(shard, block, same, most)), np.int64).reshape(-1, 4)
                yield pa.record_batch([pa.array(rows[:, 0]), pa.array(rows[:, 1], pa.int32()), pa.array(rows[:, 2]), pa.array(rows[:, 3])], ["id", "band", "near", "score"])

    order = Window.partitionBy("id", "band").orderBy(F.desc("score"), "near")
    return pairs.mapInArrow(look, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def best_in_bands(shards: DataFrame, anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """:func:`search` over all shards. What the shard with the longest vectors gives raises the lower bounds first: a band that has
    ``most`` results there needs nothing below the last of them."""
    longest = shards.agg(F.max_by("shard", F.struct("longest", "shard"))).first()[0]
    last = search(shards.where(F.col("shard") == F.lit(longest)), anchors, same, most).where(F.col("rank") == most)
    last = last.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("band", "score"))).alias("last"))
    raised = F.transform("low", lambda low, band: F.greatest(low, F.try_element_at("last", band)))
    anchors = kept(anchors.join(last, "id", "left").withColumn("low", raised).drop("last"))
    return search(shards, anchors, same, most)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Each row of ``anchors`` has as positives the ``positives`` rows of its label with the highest scores. For each of them
    the best ``negatives`` rows of other labels are returned whose score lies from ``least`` to ``most`` per cent of the positive's.
    A score is the inner product of the vectors' components rounded down to multiples of 1/``scale``, counted in whole numbers, exact
    within 63 bits. Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Of rows with the same id one stays,
    the one with the smallest label and vector. Vectors must have one length. An anchor without positives or suitable
    negatives has no rows.
    """
    whole = kept(whole_vectors(rows, scale, key, label, vector))
    shards = build_shards(whole)
    wanted = anchors.select(F.col(key).cast("bigint").alias("id")).distinct()
    asked = kept(whole.hint("merge").join(wanted, "id"))
    open_band = asked.withColumns({"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))})
    near = kept(best_in_bands(shards, open_band, True, positives).select("id", F.col("near").alias("positive_id"), F.col("score").alias("positive_score")))
    bands = near.where("positive_score >= 0").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("positive_score", "positive_id"))).alias("near"))
    low = F.transform("near", lambda x: F.call_function("div", x.positive_score * least + 99, F.lit(100)))
    high = F.transform("near", lambda x: F.call_function("div", x.positive_score * most, F.lit(100)))
    bands = kept(bands.withColumns({"low": low, "high": high}))
    found = best_in_bands(shards, asked.join(bands.drop("near"), "id"), False, negatives).withColumnRenamed("near", "negative_id")
    positive = F.col("near")[F.col("band")]
    found = found.join(bands.select("id", "near"), "id")
    return found.select(
        F.col("id").alias("anchor_id"),
        positive["positive_id"].alias("positive_id"),
        "rank",
        "negative_id",
        positive["positive_score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
