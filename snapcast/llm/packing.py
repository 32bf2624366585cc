"""Packing of documents into training sequences of a fixed number of tokens.

Large items, above a third of the capacity, are paired greedily: the longest takes the longest that
still fits, so a sequence holds two of them at most. Smaller items then go, longest first, where
they leave the least room. As lengths are whole numbers up to the capacity, the plan is made
on the number of items of each length: it lists how many sequences are filled by the same recipe.
Items then take their places by their rank among the items of their length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapcast.llm.tables import free_name, kept
from snapcast.llm.words import SPACES, chunks, return_memory, slices, span_hashes, text_bytes
from snapcast.sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 2
# Bytes that start no white space character, so that text can be cut before the space in front of them.
VISIBLE = ~SPACES
VISIBLE[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"

LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True
# Second bytes of the accented Latin letters that follow 0xC3; the two left out are signs.
ACCENTED = np.zeros(256, bool)
ACCENTED[[k for k in range(0x80, 0xC0) if k not in (0x97, 0xB7)]] = True


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where items go: (length, first rank, items, items per sequence, first sequence, offset).

    ``counts`` holds the number of items by length. Ranks and sequences count from 0; the items of one
    entry fill consecutive sequences, so many to each, from the offset on.
    """
    left = {k: n for k, n in counts.items() if n}
    open_bins: dict[int, list] = defaultdict(list)  # room -> [number of sequences, ((length, items), ...)]
    for size in sorted((k for k in left if 3 * k > capacity), reverse=True):
        while left[size]:
            other = next((k for k in range(min(size, capacity - size), capacity // 3, -1) if left.get(k)), 0)
            if other == size and left[size] == 1:
                other = next((k for k in range(size - 1, capacity // 3, -1) if left.get(k)), 0)
            if not other:
                open_bins[capacity - size].append((left[size], ((size, 1),)))
                left[size] = 0
            else:
                times = left[size] // 2 if other == size else min(left[size], left[other])
                open_bins[capacity - size - other].append((times, ((size, 1), (other, 1))))
                left[size] -= times
                left[other] -= times
    for size in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        todo = left[size]
        while todo:
            room = next((k for k in range(size, capacity) if open_bins.get(k)), capacity)
            number, recipe = open_bins[room].pop() if room < capacity else (todo, ())
            each = min(room // size, todo)
            used = min(number, todo // each)
            if room < capacity and used < number:
                open_bins[room].append((number - used, recipe))
            open_bins[room - each * size].append((used, (*recipe, (size, each))))
            todo -= used * each
    places, ranks, sequence = [], defaultdict(int), 0
    for number, recipe in (x for bins in open_bins.values() for x in bins):
        offset = 0
        for size, each in recipe:
            places.append((size, ranks[size], number * each, each, sequence, offset))
            ranks[size] += number * each
            offset += size * each
        sequence += number
    return places


def pack(items: DataFrame, capacity: int = CAPACITY, length: str = "length", salts: int = 1024) -> DataFrame:
    """``items`` with sequence_id and offset: each row's sequence and its place there, without gaps
    from 0. All other columns pass through; of an own column with such a name the new one replaces it.

    Lengths must be whole numbers from 0 to ``capacity``; a null or empty item gets no place (both columns null).
    Equal rows each get a place of their own. Only the number of items by length reaches the driver, at
    most ``capacity`` rows. Ranks are counted within ``salts`` shares of each length, so a length that
    most items have is spread out. The items are read twice; where they are costly to make, pass a
    written table.
    """
    items = items.drop(*(c for c in items.columns if c.lower() in ("sequence_id", "offset")))
    share, rank, before, place = (free_name(items, c) for c in ("share", "rank", "before", "place"))
    mark = F.xxhash64(*items.columns)
    dealt = items.withColumn(share, F.pmod(mark, F.lit(salts)))
    shares = dealt.where(F.col(length) > 0).groupBy(length, share).agg(F.count("*").alias("n"))
    counts = {r[0]: r.n for r in shares.groupBy(length).agg(F.sum("n").alias("n")).collect()}
    if counts and max(counts) > capacity:
        raise ValueError(f"an item of {max(counts)} tokens does not fit into {capacity}")
    places = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 6)
    # An Arrow table needs no Python process on the executors, as a list of rows would.
    plan = pa.table(dict(zip(["size", "first", "items", "each", "sequence", "at"], places.T.copy())))
    plan = F.broadcast(items.sparkSession.createDataFrame(plan))
    earlier = Window.partitionBy(length).orderBy(share).rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(length, share, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    ranked = dealt.withColumn(rank, F.row_number().over(Window.partitionBy(length, share).orderBy(mark)) - 1)
    ranked = ranked.join(shares, [length, share], "left").withColumn(rank, F.col(rank) + F.col(before))
    fits = (F.col(length) == F.col("plan.size")) & (F.col(rank) >= F.col("plan.first"))
    fits &= F.col(rank) < F.col("plan.first") + F.col("plan.items")
    nth = F.col(rank) - F.col("plan.first")
    sequence = F.col("plan.sequence") + F.floor(nth / F.col("plan.each"))
    offset = F.col("plan.at") + nth % F.col("plan.each") * F.col("plan.size")
    placed = ranked.join(plan.alias("plan"), fits, "left")
    return placed.select(*(ranked[c] for c in items.columns), sequence.alias("sequence_id"), offset.alias("offset"))


class Encoder:
    """Token ids of whole texts by a byte-level BPE tokenizer.

    Texts are cut before each space that a visible character follows and between a word and its comma
    or full stop, where such a tokenizer cuts as well. Most parts recur, so each different part is encoded once and remembered; the store starts
    afresh when it takes more than about ``REMEMBERED_BYTES``.
    """

    REMEMBERED_BYTES = 24 << 20
    ENTRY_BYTES = 120

    def __init__(self, definition: str, end: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, k in self.tokenizer.get_vocab().items():
            self.sizes[k] = len(token)
        self.end = end
        self.forget()

    def forget(self) -> None:
        """Entry 0 of the store is the end of a text."""
        self.known: dict[int, int] = {}
        self.ids, self.starts = np.array([self.end], "<u4"), np.array([0, 1])

    def learn(self, parts: list[bytes]) -> None:
        """Add the ids of new parts, in their order. Those that start with a space are encoded as one text and told
        apart by the number of bytes that each token stands for."""
        joint = b"".join(x for x in parts if x[:1] == b" ").decode()
        tokens = np.array(self.tokenizer.encode_batch_fast([joint], add_special_tokens=False)[0].ids, "<u4")
        reached = np.cumsum(self.sizes[tokens])
        edges = np.searchsorted(reached, np.cumsum([len(x) for x in parts if x[:1] == b" "]), "left") + 1
        spaced = iter(np.split(tokens, edges))
        single = iter(self.tokenizer.encode_batch_fast([x.decode() for x in parts if x[:1] != b" "], add_special_tokens=False))
        new = [next(spaced) if x[:1] == b" " else np.array(next(single).ids, "<u4") for x in parts]
        self.ids = np.concatenate([self.ids, *new])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in new])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text followed by the end id, and where each text starts."""
        data, starts = text_bytes(texts)
        ids, lengths = [np.zeros(0, "<u4")], []
        for first, last in chunks(starts):
            part, edges = data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
            filled = edges[1:] > edges[:-1]
            cut = part == 32
            cut[:-1] &= VISIBLE[part[1:]]
            cut[2:] |= ((part[2:] == 44) | (part[2:] == 46)) & (LETTERS[part[1:-1]] | (part[:-2] == 0xC3) & ACCENTED[part[1:-1]])
            cut[edges[1:][filled] - 1] = False
            cut[edges[:-1][filled]] = True
            at = np.flatnonzero(cut)
            codes = np.zeros(0, np.int64)
            if len(at):
                marks, different = pd.factorize(span_hashes(part.astype(np.uint64) + np.uint64(1), at))
                if len(self.known) * self.ENTRY_BYTES + self.ids.nbytes > self.REMEMBERED_BYTES:
                    self.forget()
                place = np.array([self.known.get(x, -1) for x in different.tolist()])
                new = np.flatnonzero(place < 0)
                if len(new):
                    seen = np.empty(len(different), np.int64)
                    seen[marks[::-1]] = np.arange(len(marks))[::-1]
                    ends, raw = np.append(at[1:], len(part)), part.tobytes()
                    place[new] = len(self.starts) - 1 + np.arange(len(new))
                    self.learn([raw[a:b] for a, b in zip(at[seen[new]], ends[seen[new]])])
                    self.known.update(zip(different[new].tolist(), place[new].tolist()))
                codes = place[marks]
            codes = np.insert(codes, np.searchsorted(at, edges[1:]), 0)
            sizes = np.diff(self.starts)[codes]
            ends = np.cumsum(sizes)
            ids.append(self.ids[np.arange(ends[-1]) + np.repeat(self.starts[codes] - ends + sizes, sizes)])
            lengths.append(np.diff(ends[codes == 0], prepend=0))
        return np.concatenate(ids), np.concatenate([[0], *lengths]).cumsum()


ENCODERS: dict = {}


def pieces_of(ids: np.ndarray, starts: np.ndarray, capacity: int) -> pa.Array:
    """The pieces of each text, given all ids in a row and where each text starts."""
    lengths = np.diff(starts)
    number = -(-lengths // capacity)
    edges = np.concatenate([[0], np.cumsum(number)])
    piece = np.arange(edges[-1]) - np.repeat(edges[:-1], number)
    short = lengths - (number - 1) * capacity
    start = np.where(piece > 0, np.repeat(short, number) + (piece - 1) * capacity, 0)
    borders = np.append(start + np.repeat(starts[:-1], number), starts[-1])
    raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(piece), [None, pa.py_buffer(borders * 4), pa.py_buffer(ids)])
    columns = [pa.array(piece, pa.int32()), pa.array(start), pa.array(np.diff(borders)), raw.cast(pa.binary())]
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"]))


def token_pieces(definition: str, text: Column, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> Column:
    """The token ids of a text and the ``end`` id, cut into pieces: piece number, start, length and ids
    (unsigned 32-bit, little-endian). Only the first of several pieces may be shorter than
    ``capacity``. A null is an empty text, which is the ``end`` id alone. ``definition`` is the
    content of a byte-level BPE tokenizer's file."""

    @F.arrow_udf(PIECE)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if (definition, end) not in ENCODERS:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            ENCODERS[definition, end] = Encoder(definition, end)
        encoder = ENCODERS[definition, end]
        try:
            for texts in batches:
                for part in slices(texts):
                    yield pieces_of(*encoder.encode(part), capacity)
        finally:
            encoder.forget()
            return_memory()

    return cut(text)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens go in sequences of 1024, with a checksum of each piece's ids.

    ``tokenizer`` is the tokenizer's file, by default the 50,000-token byte-level one in TOKENIZER_DIR.
    """
    pieces = document_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return pack(kept(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))


def document_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of every document's tokens: doc_id, piece, start, length, ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    pieces = docs.select("doc_id", F.explode(token_pieces(definition, F.col("text"))).alias("piece"))
    return pieces.select("doc_id", "piece.*")
