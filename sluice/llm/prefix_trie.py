"""The trie of conversation beginnings: which conversations share their first turns, and how many tokens that saves.

Every beginning of a conversation has a digest.  A count-min sketch of all
digests, small enough to send to every task, never counts too low: where it
says one, a single conversation begins so, and this node and all below it
are made on the spot.  Only beginnings that may be shared are shuffled and
counted exactly, so a wrong guess of the sketch costs time, never a result.

Sums over subtrees need no walk from level to level.  Each node is booked on
its smallest member; a node's subtree is then what its members have booked at
its depth and below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import stored
from sluice.llm.words import mix, word_count

#: Rows of the sketch, cells in one piece of a row, and the largest row, which makes 48 MB of bits.
HASHES, PIECE, LARGEST_ROW = 3, 1 << 16, 1 << 27
#: Ids of one run of members that are joined to text at once.
RUN = 4096
KEY = ["depth", "a", "b"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All beginnings of conversations, the empty one included.

    Returns ``conv_id``, ``depth`` (turns), the digest ``a`` and ``b``, that of
    the beginning without its last turn (``above_a``, ``above_b``), ``words``
    of the last turn and ``last``, true for a whole conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        "conv_id", F.lit(True).alias("said"), F.col("turn"), role.alias("role"), F.xxhash64(role, text).alias("one"),
        F.xxhash64(text, F.lit(1), role).alias("two"), word_count(text).alias("words"))
    ids = slim.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    slim = ids.distinct().withColumn("said", F.lit(False)).unionByName(slim, allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy("said", "turn", "role", "one", "two")
    slim = slim.withColumn("depth", F.row_number().over(order).cast("long") - 1)
    along = Window.partitionBy("conv_id").orderBy("depth")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    # a turn's place is part of its hash, so the order of turns counts
    slim = slim.withColumns({"one": F.when(F.col("said"), F.xxhash64("depth", "one")).otherwise(0),
                             "two": F.when(F.col("said"), F.xxhash64("two", "depth")).otherwise(0)})
    slim = slim.withColumns({"a": F.bit_xor("one").over(so_far), "b": F.bit_xor("two").over(so_far),
                             "last": F.lead("depth").over(along).isNull()})
    return slim.select("conv_id", *KEY, F.col("a").bitwiseXOR(F.col("one")).alias("above_a"),
                       F.col("b").bitwiseXOR(F.col("two")).alias("above_b"), F.coalesce("words", F.lit(0)).alias("words"), "last")


def cells(digests: np.ndarray, width: int) -> np.ndarray:
    """The cell of each digest in each row of the sketch, numbered through."""
    digests = digests.view(np.uint64)
    return np.array([(mix(digests + np.uint64(k)) & np.uint64(width - 1)) + np.uint64(k * width) for k in range(HASHES)])


def _touched(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(cells(batch["a"].to_numpy(), width), return_counts=True)
            found = np.repeat(found, np.minimum(times, 2)).astype(np.int64)
            pieces, first = np.unique(found // PIECE, return_index=True)
            parts = np.split((found % PIECE).astype(np.uint16), first[1:]) if len(found) else []
            yield pa.record_batch({"piece": pieces, "cells": pa.array([p.tobytes() for p in parts], pa.binary())})
    return run


def _repeated_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, part in zip(batch["piece"].to_pylist(), batch["cells"]):
            new = np.bincount(np.frombuffer(part.as_py(), np.uint16), minlength=PIECE)
            counts[piece] = np.minimum(counts.get(piece, 0) + new, 2).astype(np.uint8)
    yield pa.record_batch({"piece": pa.array(list(counts), pa.int64()),
                           "bits": pa.array([np.packbits(c > 1).tobytes() for c in counts.values()], pa.binary())})


def repeated_bits(prefixes: DataFrame, largest_row: int) -> tuple[np.ndarray, int]:
    """The sketch of all digests, one bit for each cell that was counted more than once, and the width of its rows."""
    width = min(largest_row, 1 << (4 * prefixes.count()).bit_length())
    touched = prefixes.select("a").mapInArrow(_touched(width), "piece long, cells binary")
    bits = np.zeros(-(-HASHES * width // PIECE) * PIECE // 8, np.uint8)
    for row in touched.repartition("piece").mapInArrow(_repeated_cells, "piece long, bits binary").toLocalIterator():
        bits[row.piece * PIECE // 8:(row.piece + 1) * PIECE // 8] = np.frombuffer(row.bits, np.uint8)
    return bits, width


def screen(prefixes: DataFrame, largest_row: int = LARGEST_ROW) -> DataFrame:
    """Add ``alone``, true only if no other conversation begins so, and ``above_alone`` for the beginning one turn shorter."""
    bits, width = repeated_bits(prefixes, largest_row)
    sketch = prefixes.sparkSession.sparkContext.broadcast(bits)

    def estimate_is_one(digests: pa.Array) -> np.ndarray:
        at = cells(digests.to_numpy(), width)
        return ((sketch.value[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8)) & 128 == 0).any(axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = [pa.array(estimate_is_one(batch[c])) for c in ("a", "above_a")]
            yield pa.RecordBatch.from_arrays(batch.columns + added, batch.schema.names + ["alone", "above_alone"])

    fields = ", ".join(f"{name} {kind}" for name, kind in prefixes.dtypes)
    return prefixes.mapInArrow(run, f"{fields}, alone boolean, above_alone boolean")


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's runs of ids, which arrive in order, joined by commas."""
    at, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch[c].to_pylist() for c in (*KEY, "ids"))):
            if key == at:
                digest.update(b"," + ids.encode())
                continue
            if at:
                done.append((*at, digest.hexdigest()))
            at, digest = key, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    yield _digest_rows([(*at, digest.hexdigest())] if at else [])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch({c: pa.array([r[k] for r in rows], pa.string() if c == "ends" else pa.int64())
                            for k, c in enumerate((*KEY, "ends"))})


def end_digests(members: DataFrame) -> DataFrame:
    """For each node, the digest of the ids of conversations that end there, in ascending order."""
    runs = members.groupBy(*KEY, F.floor(F.col("conv_id") / RUN).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return runs.repartition(*KEY).sortWithinPartitions(*KEY, "run").select(*KEY, "ids").mapInArrow(
        _id_digests, "depth long, a long, b long, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, largest_row: int = LARGEST_ROW) -> DataFrame:
    """The nodes of the trie of all conversation beginnings.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; conversations
    without turns can be named by ``conversations`` (``conv_id``).  Returns per
    node its smallest member ``conv_id`` and ``depth``, which tell it from all
    others, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` of its subtree (words of turns that need not be processed
    again) and ``ends_sha256``, a digest of the ids of conversations that end there.
    ``largest_row`` (a power of two) bounds the cells in a row of the sketch.

    A null role or text is an empty one.  Turns with equal numbers are ordered
    by role and content, null numbers first.  Turns without ``conv_id`` are left out,
    other columns are ignored, and an empty table has no nodes.
    """
    found = stored(screen(stored(conversation_prefixes(turns, conversations), "prefixes"), largest_row), "screened")
    shared, alone = found.where("not alone"), found.where("alone")
    nodes = stored(shared.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"),
        F.max("words").alias("words"), F.max("above_a").alias("above_a"), F.max("above_b").alias("above_b")), "nodes")

    # what each conversation has booked at each depth, next to the beginnings that ask for it
    no_digest = [F.lit(None).cast("long").alias(c) for c in ("a", "b")]
    zero = F.lit(0).cast("long")
    booked = (shared.select("conv_id", *KEY, zero.alias("saved"), zero.alias("leaf"), zero.alias("node"))
              .union(nodes.select("conv_id", "depth", *no_digest, (F.col("n_convs") - 1) * F.col("words"),
                                  (F.col("n_ends") == F.col("n_convs")).cast("long"), zero + 1))
              .union(alone.where("last or not above_alone").select("conv_id", "depth", *no_digest, zero, F.col("last").cast("long"), zero + 1)))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    below, next_one = by_depth.rangeBetween(0, Window.unboundedFollowing), by_depth.rangeBetween(1, 1)
    sums = (booked.select("conv_id", *KEY, F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaves"),
                          F.coalesce(F.sum("node").over(next_one), zero).alias("children")).where("a is not null")
            .groupBy(*KEY).agg(F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"), F.col("b").alias("above_b"),
                         F.col("conv_id").alias("above_conv_id"))

    def with_parent(rows: DataFrame) -> DataFrame:
        parent = F.when(F.col("depth") > 0, F.coalesce("above_conv_id", "conv_id"))
        return rows.join(above, ["depth", "above_a", "above_b"], "left").withColumn("parent_conv_id", parent)

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    none = F.sha2(F.lit(""), 256)
    common = (with_parent(nodes).join(sums, KEY).join(end_digests(shared.where("last")), KEY, "left")
              .withColumn("ends_sha256", F.coalesce("ends", none)).select(*columns))
    inner = alone.where("above_alone and depth > 0").withColumn("parent_conv_id", F.col("conv_id"))
    heads = with_parent(alone.where("not above_alone or depth = 0"))
    tails = [rows.select("conv_id", "depth", "parent_conv_id", (zero + 1).alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
                         (zero + 1).alias("n_leaves"), zero.alias("saved_tokens"),
                         F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none).alias("ends_sha256"))
             for rows in (inner, heads)]
    return common.unionByName(tails[0]).unionByName(tails[1])
