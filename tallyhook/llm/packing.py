"""Packing tokenized documents into training sequences by swap-based local search.

Only documents longer than a sequence are cut.  Pieces are dealt into groups of
bounded size, and every group fills sequences on its own: a best-fit start, then
exchanges between underfull sequences (a move, one for one, two for one), each of
which makes the fuller one fuller, until the emptier one is empty.
"""

from __future__ import annotations

import os
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.llm.tokens import ID, TokenBytes
from tallyhook.session import materialize
from tallyhook.sources.tables import read_table

GROUP = 10_000
#: The search ends after this many sequences in a row that could not be emptied.
PATIENCE = 3


def token_pieces(documents: DataFrame, ranks_path: str, size: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Tokenize whole texts and cut those over ``size`` tokens; the first piece takes the odd rest."""

    def tokenize(batches):
        words = TokenBytes(ranks_path)
        end = np.array([end_id], ID).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.of_text(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, crc32(own), own if keep_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Put pieces, longest first, where they leave the least room; returns each bin's pieces."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has r tokens of room
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(i)
        else:
            room, at = size, len(bins)
            bins.append([i])
        left = room - lengths[i]
        if left:
            by_room.setdefault(left, []).append(at)
            rooms |= 1 << left
    return bins


def _exchange(giver: list[int], taker: list[int], room: int, lengths: list[int]) -> bool:
    """Fill up to ``room`` more tokens of ``taker`` from ``giver`` by the best single exchange."""
    best, chosen = 0, None
    out = [((), 0), *(((y,), lengths[y]) for y in taker)]
    into = [((x,), lengths[x]) for x in giver] + [((x, z), lengths[x] + lengths[z]) for x, z in combinations(giver, 2)]
    for give, given in into:
        for back, returned in out:
            if best < given - returned <= room:
                best, chosen = given - returned, (give, back)
    if not chosen:
        return False
    for x in chosen[0]:
        giver.remove(x)
        taker.append(x)
    for y in chosen[1]:
        taker.remove(y)
        giver.append(y)
    return True


def local_search(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty the least filled bins into the others, one after the other, until ``PATIENCE`` of them in a row resist."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    least = -(-sum(lengths) // size)
    order = sorted((b for b in range(len(bins)) if fill[b] < size), key=fill.__getitem__)
    full, failures = len(bins), 0
    for at, giver in enumerate(order):
        if full <= least or failures >= PATIENCE:
            break
        for taker in reversed(order[at + 1:]):
            room = size - fill[taker]
            if room and fill[taker] >= fill[giver] and _exchange(bins[giver], bins[taker], room, lengths):
                moved = sum(lengths[i] for i in bins[taker]) - fill[taker]
                fill[taker] += moved
                fill[giver] -= moved
                if not bins[giver]:
                    break
        if bins[giver]:
            failures += 1
        else:
            full, failures = full - 1, 0
    return [b for b in bins if b]


def pack_documents(documents: DataFrame, size: int = 1024, end_id: int = 2, ranks_path: str | None = None,
                   keep_ids: bool = True) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``size`` tokens as the search finds.

    ``documents`` has doc_id and text; other columns are ignored.  A document's
    tokens are those of its text and then ``end_id``.  Longer ones are cut into
    pieces of ``size`` tokens, of which the first may be shorter.  Returns per
    piece doc_id, piece, start (tokens of the document before it), length,
    ids_crc32, ids (the piece's ids as little-endian unsigned 32-bit bytes, null
    without ``keep_ids``), sequence_id and offset (its place there).

    Null and empty texts are the end token alone.  Repeated rows are packed each
    for itself.  ``ranks_path`` defaults to byte_bpe_50k.tiktoken in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = materialize(token_pieces(documents, ranks_path, size, end_id, keep_ids), "pieces")
    groups = -(-pieces.count() // GROUP) or 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, members in enumerate(local_search(best_fit(lengths, size), lengths, size)):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        return rows.assign(sequence_id=sequence + rows["part"] * 2**32, offset=offset).drop(columns="part")

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, sequence_id long, offset long")


def pack_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of the stored documents lies in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), keep_ids=False).drop("ids")
