"""Removal of long strings that occur more than once, by a growing family of suffix lists.

Of all suffixes of the texts, one is sampled for each neighbourhood: the one
in a window of ``width`` bytes whose first bytes have the smallest hash.  The
choice depends on the window alone, so equal windows sample the same suffix,
and a window repeats only if its sampled suffix does.

New texts come in batches.  Each batch gets a sorted list of its suffixes,
which is merged against the lists of earlier batches to find common ones;
lists of equal size are joined into one, so there are never more than the
logarithm of the number of batches.  Suffixes are ordered by a fingerprint of
their first bytes, not by alphabet, as only equality is asked for.

What surrounds a repeated suffix is then compared.  Equal surroundings settle
all their windows at once.  The others are cut out of the texts and brought
together by suffix, and all strings of ``width`` bytes in them are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import stored
from sluice.llm.words import mix, powers, row_blocks, text_bytes
from sluice.tables import read_table

#: First bytes of a suffix that its hash covers, and window starts handled at a time.
PREFIX, CHUNK = 32, 1 << 17
#: Surroundings of one suffix that a task compares; more are compared window by window all over the cluster.
CROWD = 20_000
BATCHES = 4
_BYTES = mix(np.arange(1, 257))


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any part of ``data`` follows, and factors that free it from its place."""
    up, down = powers(len(data) + 1)
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:len(data)]))), down


def part_hashes(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[0][ends] - sums[0][starts]) * sums[1][starts])


def smallest_within(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values."""
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Neighbouring windows of texts that sample the same suffix.

    Yields arrays: row, hash of the suffix, hash of all bytes in the windows,
    first window and number of windows.
    """
    for at in range(0, len(data) - width + 1, CHUNK):
        part = data[at:at + CHUNK + width - 1]
        n = len(part) - width + 1
        sums = running_sums(part)
        places = np.arange(len(part) - PREFIX + 1)
        hashes = part_hashes(sums, places, places + PREFIX)
        # the smallest hash, and the first place that has it
        best = smallest_within((hashes >> np.uint64(20) << np.uint64(20)) | places.astype(np.uint64), width - PREFIX + 1)
        suffix = (best[:n] & np.uint64((1 << 20) - 1)).astype(np.int64)
        inner = offsets[(offsets > at) & (offsets < at + len(part))] - at
        crossing = np.zeros(len(part) + 1, np.int64)
        np.add.at(crossing, np.maximum(inner - width + 1, 0), 1)
        np.add.at(crossing, inner, -1)
        suffix[np.cumsum(crossing[:n]) > 0] = -1
        first = np.concatenate(([0], np.flatnonzero(suffix[1:] != suffix[:-1]) + 1))
        count = np.diff(np.append(first, n))
        first, count = first[suffix[first] >= 0], count[suffix[first] >= 0]
        row = np.searchsorted(offsets, at + first, "right") - 1
        around = part_hashes(sums, first, first + count + width - 1)
        yield row, hashes[suffix[first]], around, at + first - offsets[row], count


def _suffix_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in row_blocks(batch["text"]):
                part = batch.slice(at, end - at)
                for row, suffix, around, start, n in sampled_suffixes(*text_bytes(part["text"]), width):
                    yield pa.record_batch({"row": part["row"].take(pa.array(row)), "suffix": suffix.view(np.int64),
                                           "around": around.view(np.int64), "start": start, "n": n})
    return run


class SuffixIndex:
    """Sorted lists of the suffixes seen so far, each of a number of batches that is a power of two."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch (column ``suffix``) and return those of its suffixes that occur elsewhere, in it or before it."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self.in_order(older.union(newer).distinct())))
        counted = self.in_order(suffixes.groupBy("suffix").count())
        found = [counted.where("count > 1").select("suffix")]
        found += [counted.select("suffix").join(level, "suffix", "left_semi") for _, level in self.levels]
        self.levels.append((1, counted.select("suffix")))
        return reduce(DataFrame.union, found)

    @staticmethod
    def in_order(suffixes: DataFrame) -> DataFrame:
        return stored(suffixes.sortWithinPartitions("suffix"), "suffixes")


def _cut_out(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, places in zip(batch["row"], batch["text"], batch["places"]):
                data = text.as_py().encode()
                suffix, start, n, single, crowded = (places.values.field(k) for k in range(5))
                strings = [data[s:s + k + width - 1] for s, k in zip(start.to_pylist(), n.to_pylist())]
                yield pa.record_batch({"row": pa.array([row.as_py()] * len(strings), pa.int64()), "suffix": suffix, "start": start,
                                       "single": single, "crowded": crowded, "string": pa.array(strings, pa.binary())})
    return run


def window_hashes(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of the strings, and for each its string and its place there."""
    hashes, rows, places = [], [], []
    for at in range(0, len(strings), 256):
        some = strings[at:at + 256].to_pylist()
        data, offsets = np.frombuffer(b"".join(some), np.uint8), np.cumsum([0, *map(len, some)])
        counts = np.diff(offsets) - width + 1
        row = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = offsets[row] + place
        hashes.append(part_hashes(running_sums(data), start, start + width))
        rows.append(row + at)
        places.append(place)
    return np.concatenate(hashes), np.concatenate(rows), np.concatenate(places)


def _repeated_windows(width: int):
    """Compare strings that arrive ordered by suffix; those of one suffix are handled together."""
    def compared(batch: pa.Table) -> pa.RecordBatch:
        hashes, row, place = window_hashes(batch["string"].combine_chunks(), width)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        repeated &= batch["single"].to_numpy()[row]
        edge = np.concatenate(([True], (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])))
        first = np.flatnonzero(edge)
        count = np.diff(np.append(first, len(row)))[repeated[first]]
        first = first[repeated[first]]
        return pa.record_batch({"row": batch["row"].to_numpy()[row[first]], "start": batch["start"].to_numpy()[row[first]] + place[first],
                                "n": count})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            waiting = new if waiting is None else pa.concat_tables([waiting, new])
            suffix = waiting["suffix"].to_numpy()
            whole = int(np.searchsorted(suffix, suffix[-1])) if len(suffix) else 0
            if whole:
                yield compared(waiting.slice(0, whole))
                waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield compared(waiting)
    return run


def _window_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                hashes, row, place = window_hashes(part["string"], width)
                yield pa.record_batch({"window": hashes.view(np.int64), "row": part["row"].to_numpy()[row],
                                       "start": part["start"].to_numpy()[row] + place,
                                       "single": part["single"].take(pa.array(row))})
    return run


def repeated_windows(texts: DataFrame, width: int, batches: int = BATCHES, crowd: int = CROWD) -> DataFrame:
    """Where windows of ``width`` bytes lie that occur anywhere else: ``row``, ``start`` of the first and their number ``n``."""
    found = stored(texts.mapInArrow(_suffix_rows(width), "row long, suffix long, around long, start long, n long"), "samples")
    index = SuffixIndex()
    hits = [index.add(found.where(F.pmod(F.xxhash64("row"), F.lit(batches)) == k).select("suffix")) for k in range(batches)]
    # a later batch finds what it shares with earlier ones, so the suffix is known whichever text it came from
    repeated = stored(reduce(DataFrame.union, hits).distinct(), "repeated")
    common = stored(found.join(repeated, "suffix", "left_semi"), "common")
    kinds = stored(common.groupBy("suffix", "around").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "n")).alias("place")), "kinds")
    equal = common.join(kinds.where("copies > 1"), ["suffix", "around"], "left_semi").select("row", "start", "n")

    groups = kinds.groupBy("suffix").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 and fewest = 1")
    places = kinds.join(groups, "suffix").groupBy(F.col("place.row").alias("row")).agg(F.collect_list(F.struct(
        "suffix", "place.start", "place.n", (F.col("copies") == 1).alias("single"), (F.col("kinds") > crowd).alias("crowded"))).alias("places"))
    strings = stored(texts.join(places, "row").mapInArrow(
        _cut_out(width), "row long, suffix long, start long, single boolean, crowded boolean, string binary"), "strings")
    together = strings.where("not crowded").repartition("suffix").sortWithinPartitions("suffix")
    compared = together.mapInArrow(_repeated_windows(width), "row long, start long, n long")
    windows = strings.where("crowded").mapInArrow(_window_rows(width), "window long, row long, start long, single boolean")
    twice = windows.groupBy("window").count().where("count > 1")
    crowded = windows.where("single").join(twice, "window", "left_semi").select("row", "start", F.lit(1).cast("long").alias("n"))
    return equal.union(compared).union(crowded)


def _without_windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in row_blocks(batch["text"]):
                removed, spans, kept = [], [], []
                for text, windows in zip(batch["text"][at:end], batch["windows"][at:end]):
                    data = text.as_py().encode()
                    removed.append(0)
                    spans.append(0)
                    if windows.is_valid:
                        start, n = (windows.values.field(k).to_numpy() for k in range(2))
                        change = np.zeros(len(data) + 1, np.int64)
                        np.add.at(change, start, 1)
                        np.add.at(change, start + n + width - 1, -1)
                        gone = np.cumsum(change[:-1]) > 0
                        removed[-1] = int(gone.sum())
                        spans[-1] = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                        data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    kept.append(data)
                yield pa.record_batch({"id": batch["id"][at:end], "n_removed": pa.array(removed, pa.int64()),
                                       "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})
    return run


def drop_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 400,
                          batches: int = BATCHES, crowd: int = CROWD) -> DataFrame:
    """Remove every byte that lies in a string of ``width`` bytes which occurs anywhere else, in the same text or another.

    All copies go, the first included.  Strings may overlap, lie within one text, and are judged on the
    input, not on what is left.  Returns one row per input row: the id,
    ``n_removed`` bytes, ``n_spans`` (runs of removed bytes) and ``kept``, the
    remaining bytes, which need not be valid UTF-8.

    A null text is an empty one, and texts shorter than ``width`` stay whole.
    Repeated rows are copies of each other, whatever their ids.  Other columns
    are ignored.  Two different strings are taken for equal with a probability
    of about 5e-20.
    """
    if width <= PREFIX:
        raise ValueError(f"width must be more than {PREFIX} bytes")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    windows = repeated_windows(texts.select("row", "text"), width, batches, crowd)
    windows = windows.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("windows"))
    kind = docs.schema[id_column].dataType.simpleString()
    return (texts.join(windows, "row", "left").select("id", "text", "windows")
            .mapInArrow(_without_windows(width), f"id {kind}, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_column))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after removing the 400-byte strings that occur more than once."""
    kept = drop_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed",
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
