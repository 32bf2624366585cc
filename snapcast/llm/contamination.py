"""Benchmark passages in documents, also with a few edits, by pigeonhole matching.

A passage may differ from a benchmark item by up to one edit per 20 bytes. Cut into one piece more
than that, at least one piece must occur unchanged. Pieces are found through their first eight bytes in
a whole batch of texts at once; each hit is confirmed by Myers' bit-parallel edit distance against the
surrounding text. ASCII letter case and the kind of white space do not count as edits.

Items of less than 32 bytes would match by chance if edits were allowed. They are found as they stand, between word borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.llm.tables import free_name
from snapcast.llm.words import LOWER, SPACES, chunks, text_bytes
from snapcast.sources.tables import read_table

BYTES_PER_EDIT = 20
LEAST_BYTES_WITH_EDITS = 32
ITEM_BYTES_AT_ONCE = 16 << 20
SAME = np.where(SPACES, np.uint8(32), LOWER)
# Bytes of words: ASCII letters and digits, and all characters beyond ASCII.
WORD = np.array([x > 127 or chr(x).isalnum() for x in range(256)])
HIT = "array<struct<item_id:bigint,start:bigint,end:bigint,edits:int>>"


def best_end(item: bytes, window: bytes) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``window``, and that part's end (the first of
    equals). The distance column of each position is kept as two integers, one bit per byte of the item."""
    places: dict[int, int] = {}
    for k, byte in enumerate(item):
        places[byte] = places.get(byte, 0) | 1 << k
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for at, byte in enumerate(window):
        equal = places.get(byte, 0)
        vertical = equal | down
        cross = (((equal & up) + up) ^ up) | equal
        rise, fall = down | ~(cross | up) & full, up & cross
        edits += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
        if edits < best[0]:
            best = (edits, at + 1)
    return best


class Pieces:
    """The pieces of a bounded set of benchmark items, ready for search in batches of texts."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.short: dict[bytes, list[int]] = {}
        for name, text in items:
            if len(text) < LEAST_BYTES_WITH_EDITS:
                self.short.setdefault(text, []).append(name)
        self.finder = None
        self.items = items = [x for x in items if len(x[1]) >= LEAST_BYTES_WITH_EDITS]
        pieces = []
        for k, (_, text) in enumerate(items):
            cuts = np.linspace(0, len(text), len(text) // BYTES_PER_EDIT + 2).astype(int)
            pieces += [(text[a : a + 8], text[b - 8 : b], b - a, k, a) for a, b in zip(cuts[:-1], cuts[1:])]
        pieces.sort()
        column = lambda k: np.array([p[k] for p in pieces], np.int64)
        self.heads = np.frombuffer(b"".join(p[0] for p in pieces), "<u8")
        order = np.argsort(self.heads, kind="stable")
        self.heads, self.tails = self.heads[order], np.frombuffer(b"".join(p[1] for p in pieces), "<u8")[order]
        self.sizes, self.owner, self.offset = (column(k)[order] for k in (2, 3, 4))
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.slot(self.heads)] = True

    @staticmethod
    def slot(heads: np.ndarray) -> np.ndarray:
        return (heads * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces lie in ``data``, and which."""
        if len(data) < 8:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        runs = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
        at = np.flatnonzero(self.filter[self.slot(runs)])
        first, last = np.searchsorted(self.heads, runs[at]), np.searchsorted(self.heads, runs[at], "right")
        found, times = at[last > first], (last - first)[last > first]
        piece = np.arange(times.sum()) + np.repeat(first[last > first] - np.cumsum(times) + times, times)
        found = np.repeat(found, times)
        tail = found + self.sizes[piece] - 8
        whole = tail < len(runs)
        whole[whole] = runs[tail[whole]] == self.tails[piece[whole]]
        return found[whole], piece[whole]

    def short_hits(self, data: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """Start, end and names of the short items in ``data``."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for text, names in self.short.items():
                self.finder.add_word(text.decode("latin-1"), (len(text), names))
            self.finder.make_automaton()
        inside = WORD[data]
        for last, (size, names) in self.finder.iter(data.tobytes().decode("latin-1")):
            start, end = last + 1 - size, last + 1
            if not (start and inside[start - 1] and inside[start] or end < len(data) and inside[end] and inside[last]):
                yield start, end, names

    def passages(self, texts: pa.Array) -> list[list[dict]]:
        """The passages in each text: item, start and end in characters, number of edits."""
        data, starts = text_bytes(texts)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, last in chunks(starts):
            part = SAME[data[starts[first] : starts[last]]]
            edges = starts[first : last + 1] - starts[first]
            at, piece = self.hits(part)
            row, owner, begin = np.searchsorted(edges, at, "right") - 1, self.owner[piece], at - self.offset[piece]
            tried: tuple = (-1, -1, 0)
            for k in np.lexsort((begin, owner, row)):
                name, item = self.items[owner[k]]
                allowed = len(item) // BYTES_PER_EDIT
                if (row[k], owner[k]) == tried[:2] and begin[k] <= tried[2]:
                    continue
                left, right = edges[row[k]], edges[row[k] + 1]
                low = max(left, begin[k] - allowed)
                window = part[low : min(right, begin[k] + len(item) + 3 * allowed)].tobytes()
                edits, end = best_end(item, window)
                tried = (row[k], owner[k], begin[k] + allowed)
                if edits <= allowed:
                    start = end - best_end(item[::-1], window[:end][::-1])[1]
                    before = np.count_nonzero((part[left : low + start] & 0xC0) != 0x80)
                    size = np.count_nonzero((part[low + start : low + end] & 0xC0) != 0x80)
                    out[first + row[k]].append({"item_id": name, "start": before, "end": before + size, "edits": edits})
                    tried = (row[k], owner[k], low + end - len(item) // 2)
            for row in range(last - first) if self.short else ():
                text = part[edges[row] : edges[row + 1]]
                places = np.cumsum((text & 0xC0) != 0x80)
                for start, end, names in self.short_hits(text):
                    span = {"start": int(places[start]) - 1, "end": int(places[end - 1]), "edits": 0}
                    out[first + row] += [{"item_id": name, **span} for name in names]
        return out


def passages_in(pieces: Pieces, text: Column) -> Column:
    """The passages of a text as an array of item_id, start, end and edits."""

    @F.arrow_udf(HIT)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.struct({"item_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int32()})
        return pa.array(pieces.passages(texts), pa.list_(kind))

    return search(text)


def item_blocks(items: DataFrame) -> Iterator[Pieces]:
    """The items (item_id, text) in blocks of at most about 16 MB. Those that are null or blank are left out."""
    usable = items.where(F.octet_length(F.trim("text")) > 0).select("item_id", F.trim("text").alias("text"))
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * size // ITEM_BYTES_AT_ONCE
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield Pieces([(r.item_id, SAME[np.frombuffer(r.text.encode(), np.uint8)].tobytes()) for r in rows])


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold a benchmark passage, one per passage, with the added columns
    item_id, start, end (characters, end exclusive) and edits. Where ``docs`` has a column of that name,
    the added one gets an underscore.

    Equal items are reported each. Each block of items is sent to the workers for one scan of the documents,
    so any number of items works and memory stays bounded. A null or empty text holds no passage.
    """
    names = {c: free_name(docs, c) for c in ("item_id", "start", "end", "edits")}
    passage = free_name(docs, "passage")
    added = [F.col(passage)[c].alias(name) for c, name in names.items()]
    out = docs.withColumn(passage, F.lit(None).cast(HIT)).select("*", F.explode(passage).alias(f"{passage}_")).drop(passage)
    out = out.withColumnRenamed(f"{passage}_", passage).select(*docs.columns, *added)
    for pieces in item_blocks(items):
        found = docs.withColumn(passage, passages_in(pieces, F.col(text))).where(F.size(passage) > 0)
        out = out.unionByName(found.withColumn(passage, F.explode(passage)).select(*docs.columns, *added))
    return out


def without_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, unchanged."""
    for pieces in item_blocks(items):
        docs = docs.where(F.size(passages_in(pieces, F.col(text))) == 0)
    return docs


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document: doc_id, item_id, start, end, edits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_passages(docs, read_table(spark, tables_dir, "benchmark")).drop("text")
