"""Exact removal of long word runs that an earlier document already has.

Documents are recompressed: runs of one word and then, in three rounds, pairs
of neighbouring symbols are replaced by a symbol named after its content.
Whether two symbols pair depends on the two names alone, and names are
fingerprints, so equal word runs get the same symbols in every document and
on every machine without a shared dictionary.  Only the outermost symbols of
a shared run can differ, by ``MARGIN`` words at most, so a window of
``MIN_WIDTH`` words or more always holds a whole interior symbol that all its
copies agree on.  The longest such symbol is the window's anchor.

Spark then joins on anchors: windows whose anchor no other document has are
settled at once, and the few others are compared by their own fingerprint.
Fingerprints have 64 bits; two different windows share one with a probability
of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import mix, row_blocks, row_of_each, window_hashes, word_hashes
from sluice.tables import read_table

PAIR_ROUNDS = 3
LONGEST = 1 << PAIR_ROUNDS
#: A run of this many equal words is named as a run and never paired.
RUN = 4
#: Words at either end of a shared run whose symbols may depend on what lies outside it.
MARGIN = RUN - 1 + LONGEST - 1
MIN_WIDTH = 2 * MARGIN + 2 * LONGEST
LAST_ID = (1 << 63) - 1


def symbols(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, first words and lengths of the symbols that cover the words of each row."""
    if len(hashes) == 0:
        return hashes, np.empty(0, np.int64), np.empty(0, np.int64)
    new_run = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])))
    run_starts = np.flatnonzero(new_run)
    run_length = np.repeat(np.diff(np.append(run_starts, len(hashes))), np.diff(np.append(run_starts, len(hashes))))
    fixed = run_length >= RUN
    names = np.where(fixed, mix(hashes + np.uint64(1)), hashes)
    starts, lengths = np.arange(len(hashes)), np.ones(len(hashes), np.int64)
    for round_no in range(1, PAIR_ROUNDS + 1):
        left = (mix(names + np.uint64(round_no)) & np.uint64(1)).astype(bool)
        pairs = np.flatnonzero(left[:-1] & ~left[1:] & ~fixed[:-1] & ~fixed[1:]
                               & (row[starts[:-1]] == row[starts[1:]]))
        names[pairs] = mix(names[pairs] * np.uint64(31) + names[pairs + 1])
        lengths[pairs] += lengths[pairs + 1]
        keep = np.ones(len(names), bool)
        keep[pairs + 1] = False
        names, starts, lengths, fixed = names[keep], starts[keep], lengths[keep], fixed[keep]
    return names, starts, lengths


def anchors(hashes: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` words, the longest interior symbol (ties: the smallest name).

    Entries of runs that cross from one row into the next have no meaning.
    """
    names, starts, lengths = symbols(hashes, row)
    value = np.full(len(hashes), ~np.uint64(0))
    value[starts] = ((LONGEST - lengths).astype(np.uint64) << np.uint64(61)) | (names >> np.uint64(3))
    span = width - 2 * MARGIN - LONGEST + 1
    least, reach = value[MARGIN:], 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least[:max(0, len(hashes) - width + 1)]


def whole_windows(first: np.ndarray, width: int) -> np.ndarray:
    """True for each window start whose window lies in one row."""
    row = row_of_each(first)
    n = max(0, len(row) - width + 1)
    return row[:n] == row[width - 1:] if n else np.empty(0, bool)


def _anchor_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in row_blocks(batch["text"]):
                part = batch.slice(at, end - at)
                hashes, first = word_hashes(part["text"])
                row = row_of_each(first)
                found = anchors(hashes, row, width)
                whole = whole_windows(first, width)
                row = row[:len(found)]
                new = whole.copy()
                new[1:] &= (found[1:] != found[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]
                yield pa.record_batch({"row": part["row"].take(pa.array(row[new])),
                                       "id": part["id"].take(pa.array(row[new])),
                                       "anchor": found[new].view(np.int64)})
    return run


def _window_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in row_blocks(batch["text"]):
                part = batch.slice(at, end - at)
                hashes, first = word_hashes(part["text"])
                found = anchors(hashes, row_of_each(first), width).view(np.int64)
                rows, windows = [], []
                for i, shared in enumerate(part["anchors"]):
                    a, b = first[i], first[i + 1]
                    if b - a < width:
                        continue
                    known = np.isin(found[a:b - width + 1], shared.values.to_numpy())
                    own = np.unique(window_hashes(hashes[a:b], width)[known])
                    rows.append(np.full(len(own), i))
                    windows.append(own)
                if rows:
                    rows = pa.array(np.concatenate(rows))
                    yield pa.record_batch({"row": part["row"].take(rows), "id": part["id"].take(rows),
                                           "window": np.concatenate(windows).view(np.int64)})
    return run


def _kept_rows(width: int):
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in row_blocks(batch["text"]):
                part = batch.slice(at, end - at)
                out = []
                for doc_id, text, windows in zip(part["id"], part["text"], part["windows"]):
                    words = (text.as_py() or "").encode().split()
                    total = len(words)
                    if windows.is_valid:
                        hashes, _ = word_hashes(pa.array([text.as_py()]))
                        repeated = np.isin(window_hashes(hashes, width), windows.values.to_numpy().view(np.uint64))
                        change = np.zeros(total + 1, np.int64)
                        change[:len(repeated)] += repeated
                        change[width:width + len(repeated)] -= repeated
                        words = list(compress(words, (np.cumsum(change[:total]) == 0).tolist()))
                    out.append((doc_id.as_py(), total, total - len(words), b" ".join(words).decode()))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return run


def drop_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       width: int = 50) -> DataFrame:
    """Remove from each text the words of every ``width``-word run that a smaller id also has.

    Runs are judged on the input texts, not on what is left of them, and lie
    within one document.  Returns one row per input row: the id, ``n_words``,
    ``n_removed`` and ``kept_text`` (kept words joined by one space).

    A null or empty text has no words.  A null id ranks after every other id.
    Rows with equal ids never remove each other's words.  Other columns of the
    input are ignored, whatever their names.
    """
    if width < MIN_WIDTH:
        raise ValueError(f"width must be at least {MIN_WIDTH} words")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    ranked = texts.withColumn("id", F.coalesce("id", F.lit(LAST_ID)))

    def shared(rows: DataFrame, key: str) -> DataFrame:
        """Rows whose key documents with different ids have, with the smallest such id."""
        ids = rows.groupBy(key).agg(F.min("id").alias("least"), F.max("id").alias("most"))
        return rows.join(ids.where("least < most").drop("most"), key)

    found = ranked.mapInArrow(_anchor_rows(width), "row long, id long, anchor long")
    common = shared(found, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("anchors"))
    windows = (texts.join(common, "row").withColumn("id", F.coalesce("id", F.lit(LAST_ID)))
               .mapInArrow(_window_rows(width), "row long, id long, window long"))
    repeated = (shared(windows, "window").where("id > least")
                .groupBy("row").agg(F.collect_set("window").alias("windows")))
    kept = texts.join(repeated, "row", "left").mapInArrow(
        _kept_rows(width), "id long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("id", id_column)


def repeated_run_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after removing the 50-word runs that earlier documents have."""
    kept = drop_repeated_runs(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
