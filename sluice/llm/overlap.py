"""Documents joined by the Jaccard similarity of their word n-grams.

The exact overlaps come from T-occurrence search: a document is a query
against the inverted lists of a block of others, and those that occur in
enough of its lists are similar enough.  Following DivideSkip, the few longest
lists are left out of the merge and only probed, by binary search, for the
documents that the short lists leave possible.

Which documents share a block is settled first.  Each set of n-grams gets 40
keys of three minimum hashes, and two sets at a similarity of 0.75 miss each
other on all of them with a probability of 3e-10.  Within the documents of one
key, all are searched against one leader; only where that leaves several
unconnected groups are the members of different groups searched as well, so
a large group of copies costs work in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import connected_components, stored
from sluice.llm.words import mix, row_blocks, window_hashes, word_hashes
from sluice.tables import read_table

KEYS, HASHES_PER_KEY = 40, 3
#: One odd multiplier for each minimum hash.
MULTIPLIERS = mix(np.arange(1, KEYS * HASHES_PER_KEY + 1)) | np.uint64(1)
#: The share of lists that are only probed grows with this constant of DivideSkip.
SKIP_FACTOR = 0.01
#: Documents whose inverted lists are searched together.
BLOCK = 1000


def gram_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct word n-grams of each text, as sorted hashes.

    A text of fewer than ``size`` words has its whole word sequence as its one n-gram.
    """
    hashes, first = word_hashes(column, lower=True)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        width = min(size, b - a)
        grams = np.unique(window_hashes(hashes[a:b], width)) if width else hashes[:0]
        out.append(mix(grams + np.uint64(width)) if width < size else grams)
    return out


def needed_overlap(n: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Smallest overlap at which sets of n and of each size reach the similarity."""
    return -(-percent * (n + sizes) // (100 + percent))


def inverted_lists(block: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of a block of sets in order, the set each comes from, and the sets' sizes."""
    sizes = np.array([len(x) for x in block])
    grams, owner = np.concatenate(block), np.repeat(np.arange(len(block)), sizes)
    order = np.argsort(grams, kind="stable")
    return grams[order], owner[order], sizes


def search(query: np.ndarray, lists: tuple[np.ndarray, np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """Indexes of the sets whose Jaccard similarity to ``query`` reaches ``percent``."""
    grams, owner, sizes = lists
    needed = needed_overlap(len(query), sizes, percent)
    left, right = np.searchsorted(grams, query, "left"), np.searchsorted(grams, query, "right")
    length = right - left
    by_length = np.argsort(-length, kind="stable")
    least = int(needed.min())
    skipped = min(least - 1, int(least / (SKIP_FACTOR * np.log2(length.max() + 1) + 1)))
    probed, merged = by_length[:skipped], by_length[skipped:]
    merged = merged[length[merged] > 0]
    ends = np.cumsum(length[merged])
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(left[merged] - ends + length[merged], length[merged])
    counts = np.bincount(owner[at], minlength=len(sizes))
    possible = np.flatnonzero(counts >= needed - skipped)
    for gram in probed:
        if len(possible) == 0 or length[gram] == 0:
            break
        own = owner[left[gram]:right[gram]]
        found = own[np.minimum(np.searchsorted(own, possible), len(own) - 1)] == possible
        counts[possible] += found
    return possible[counts[possible] >= needed[possible]]


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in row_blocks(batch["text"], 1 << 20):
                part = batch.slice(at, end - at)
                sets = gram_sets(part["text"], size)
                sizes = np.array([len(x) for x in sets])
                some = np.flatnonzero(sizes)
                node, keys = np.zeros(len(sets), np.uint64), np.zeros((len(sets), KEYS), np.uint64)
                if len(some):
                    grams = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[some]
                    node[some] = mix(np.add.reduceat(mix(grams), starts) + sizes[some].astype(np.uint64))
                    for k, multiplier in enumerate(MULTIPLIERS):
                        least = np.minimum.reduceat(grams * multiplier, starts)
                        keys[some, k // HASHES_PER_KEY] = mix(keys[some, k // HASHES_PER_KEY] + least + np.uint64(k))
                flat = pa.array(keys[some].ravel().view(np.int64))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum((sizes > 0) * KEYS))).astype(np.int32)), flat)
                yield pa.record_batch({"id": part["id"], "text_key": part["text_key"], "n": pa.array(sizes),
                                       "node": pa.array(node.view(np.int64), mask=sizes == 0), "keys": lists})
    return run


def lists_of(column: pa.Array) -> list[np.ndarray]:
    """The rows of a list column as arrays of unsigned integers."""
    values, offsets = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _grams(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in row_blocks(batch["text"]):
                sets = gram_sets(batch["text"].slice(at, end - at), size)
                ends = np.concatenate(([0], np.cumsum([len(x) for x in sets]))).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.record_batch({"node": batch["node"].slice(at, end - at), "grams": grams})
    return run


def _near_leader(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaders = batch["leader"].to_numpy()
            order = np.argsort(leaders, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(leaders[order])) + 1):
                if len(rows):
                    query = lists_of(batch["leader_grams"].take(pa.array(rows[:1])))[0]
                    block = lists_of(batch["grams"].take(pa.array(rows)))
                    found = pa.array(rows[search(query, inverted_lists(block), percent)])
                    yield pa.record_batch({"a": batch["node"].take(found), "b": batch["leader"].take(found)})
    return run


def _across_groups(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, components, keys = (table[c].to_numpy() for c in ("node", "component", "key"))
        is_member, is_query = table["member"].to_numpy(), table["query"].to_numpy()
        sets = lists_of(table["grams"].chunk(0))
        order = np.argsort(keys, kind="stable")
        found: list[tuple[int, int]] = []
        for rows in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            member, query = rows[is_member[rows]], rows[is_query[rows]]
            lists = inverted_lists([sets[i] for i in member]) if len(member) and len(query) else None
            for i in query if lists else ():
                near = member[search(sets[i], lists, percent)]
                _, one = np.unique(components[near], return_index=True)  # one link to each group is enough
                found += [(nodes[i], nodes[j]) for j in near[one] if components[i] != components[j]]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()),
                         "b": pa.array([x for _, x in found], pa.int64())})
    return run


def open_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The keys whose members are not all connected yet, cut into blocks to search.

    All members are to be found, in blocks of about ``BLOCK``; those outside the
    largest connected group of the key are the queries, and meet every block.
    Keys with the same members as another are left out.
    """
    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = grouped.groupBy("key", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"))
    keys = (sizes.groupBy("key").agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("groups"),
                                     F.sum("n").alias("n"), F.bit_xor("x").alias("x"))
            .where("groups > 1").groupBy("n", "x").agg(F.min_by(F.struct("key", "largest"), "key").alias("key")))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    keys = keys.select("key.key", "key.largest", parts.alias("parts"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    rows = (grouped.join(keys, "key").withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
            .withColumn("query", F.col("component") != F.col("largest"))
            .withColumn("part", F.explode(F.when(F.col("query"), every).otherwise(F.array("own"))))
            .withColumn("query_part", F.explode(every)))
    rows = rows.withColumn("member", F.col("part") == F.col("own"))
    rows = rows.withColumn("query", F.col("query") & (F.col("query_part") == F.col("own")))
    return rows.where("member or query").select("key", "parts", "part", "query_part", "node", "component", "member", "query")


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   size: int = 5, percent: int = 75) -> DataFrame:
    """Connect documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Letters A-Z are compared in lower case.  Returns one row per input row: the
    id, ``n_shingles`` (size of its set), ``component_id``, the smallest id
    reachable over such links, its own included, ``text_key`` (a hash of the
    text) and ``group`` (a number for each group, null without n-grams).

    A null or empty text has no n-grams and is linked with nothing, not even
    with another empty text.  A row without id gets the smallest id of its
    group, or null.  Rows that share an id are separate documents.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(F.col(text_column)).alias("text_key"))
    signed = stored(texts.mapInArrow(_signatures(size), "id long, text_key long, n long, node long, keys array<long>"),
                    "signatures")
    keyed = signed.where("node is not null").select("node", F.explode("keys").alias("key"))
    several = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(keyed.join(several.select("key"), "key").distinct(), "members")
    # one text stands for all documents with the same set of n-grams
    chosen = (signed.join(members.select("node").distinct(), "node").groupBy("node")
              .agg(F.min("text_key").alias("text_key")))
    chosen = chosen.join(texts.groupBy("text_key").agg(F.first("text").alias("text")), "text_key")
    grams = stored(chosen.select("node", "text").mapInArrow(_grams(size), "node long, grams array<long>"), "grams")

    lead = members.groupBy("key").agg(F.min_by("node", F.xxhash64("node")).alias("leader"))
    pairs = members.join(lead, "key").where("node != leader").select("node", "leader").distinct()
    leaders = grams.select(F.col("node").alias("leader"), F.col("grams").alias("leader_grams"))
    found = stored(pairs.join(grams, "node").join(leaders, "leader")
                   .mapInArrow(_near_leader(percent), "a long, b long"), "links")
    rest = stored(open_groups(members, stored(connected_components(found), "groups")), "rest")
    bundles = rest.count() // BLOCK + 1  # small keys are searched several at a time
    bundle = F.when(F.col("parts") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(bundles)))
    found = found.union(rest.withColumn("bundle", bundle).join(grams, "node")
                        .groupBy("bundle", "part", "query_part")
                        .applyInArrow(_across_groups(percent), "a long, b long"))
    groups = stored(connected_components(found), "groups")
    labelled = signed.select("id", "text_key", "n", "node").join(groups, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    least = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return labelled.join(least, "component", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"),
        "text_key", F.col("component").alias("group"))


def first_of_each_group(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of similar ones, and all texts without words.

    Of rows repeated with the same id and text one stays.  All columns are kept.
    """
    last = F.lit((1 << 63) - 1)
    groups = similar_groups(docs, size=size, percent=percent).withColumn("order", F.coalesce("doc_id", last))
    first = groups.where("group is not null").groupBy("group").agg(
        F.min("order").alias("order"), F.min_by("text_key", F.struct("order", "text_key")).alias("text_key"))
    kept = first.select("order", "text_key").union(groups.where("group is null").select("order", "text_key")).distinct()
    keyed = docs.select(F.struct("*").alias("doc"), F.coalesce("doc_id", last).alias("order"), F.xxhash64("text").alias("text_key"))
    return keyed.join(kept, ["order", "text_key"]).groupBy("order", "text_key").agg(F.first("doc").alias("doc")).select("doc.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a 5-gram Jaccard similarity of 0.75 or more."""
    return similar_groups(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
