"""Benchmark passages in training texts, exact or reworded.

A text holds an item if a stretch of it, twice as long as the item, has enough
of the item's words in their order (longest common subsequence); fewer are
enough if the stretch also has the item's last words, where the answer stands,
without a gap.

No such stretch is missed.  If at most 30% of an item's words are gone, then of
any larger set of its words some are left.  Each item is looked up by such a
set, made of the words that are rarest in the texts, and where enough of them
are close together the texts are compared word by word.  The last words are
looked up as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import row_blocks, window_hashes, word_hashes
from sluice.tables import read_table

ENOUGH, ENOUGH_WITH_ANSWER = 0.7, 0.5
ANSWER_WORDS = 5
#: Length of the compared stretches, in lengths of the item.
REACH = 2
#: Of the words that must be left, the part that is looked up.
LOOKED_UP = 0.25
#: Words are counted, and ruled out, by the last bits of their hashes.
BUCKETS = 1 << 16
BLOCK_BYTES = 1 << 21


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def bucket_counts(texts: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How many words of the texts fall into each of the wanted buckets; 0 for all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at, end in row_blocks(batch["text"], BLOCK_BYTES):
                counts += np.bincount(buckets(word_hashes(batch["text"].slice(at, end - at), lower=True)[0]), minlength=BUCKETS)
        yield pa.record_batch({"bucket": pa.array(wanted), "n": pa.array(counts[wanted])})

    out = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, with the places of ``a`` as bits of one number."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    free = every = (1 << len(a)) - 1
    for word in b:
        used = free & places.get(word, 0)
        free = ((free + used) | (free - used)) & every
    return len(a) - free.bit_count()


def has_run(words: list, run: list) -> bool:
    return any(words[i:i + len(run)] == run for i in range(len(words) - len(run) + 1))


class Index:
    """Finds the items that each of many hashes belongs to."""

    def __init__(self, hashes: list[np.ndarray], items: list[int]):
        keys = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], np.repeat(np.array(items, np.int64), [len(h) for h in hashes])[order]
        self.known = np.zeros(BUCKETS, bool)
        self.known[buckets(keys)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and item of every match."""
        places = np.flatnonzero(self.known[buckets(hashes)])
        low = np.searchsorted(self.keys, hashes[places])
        n = np.searchsorted(self.keys, hashes[places], "right") - low
        return np.repeat(places, n), self.items[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]


class Items:
    """Benchmark items, given by id and word hashes, and where to look for them."""

    def __init__(self, ids: list[int], words: list[np.ndarray], counts: np.ndarray):
        self.ids, self.words = ids, [w.tolist() for w in words]
        self.reach = np.array([REACH * len(w) for w in words], np.int64)
        left = [max(1, int(ENOUGH * len(w))) for w in words]
        self.least = np.array([int(np.ceil(LOOKED_UP * k)) for k in left], np.int64)
        self.rare = Index([np.unique(w[np.argsort(counts[buckets(w)], kind="stable")][:len(w) - k + least])
                           for w, k, least in zip(words, left, self.least.tolist())], list(range(len(words))))
        self.answers = {}
        for width in {min(len(w), ANSWER_WORDS) for w in words}:
            own = [i for i, w in enumerate(words) if min(len(w), ANSWER_WORDS) == width]
            self.answers[width] = Index([window_hashes(words[i][-width:], width) for i in own], own)

    def candidates(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Row, item, and first and last word at which a stretch that holds the item may begin.

        Row i has the words from ``first[i]`` to ``first[i + 1]``.
        """
        place, item = self.rare.find(words)
        order = np.lexsort((place, item))
        place, item = place[order], item[order]
        last = np.arange(len(place)) + self.least[item] - 1
        one = np.flatnonzero(last < len(place))
        one = one[(item[last[one]] == item[one]) & (place[last[one]] - place[one] < self.reach[item[one]])]
        # the words from low to high must be in the stretch
        found = [(item[one], place[one], place[last[one]])]
        for width, index in self.answers.items():
            place, item = index.find(window_hashes(words, width))
            found.append((item, place, place + width - 1))
        item, low, high = (np.concatenate(x) for x in zip(*found))
        row = np.searchsorted(first, low, "right") - 1
        begin = np.maximum(first[row], high - self.reach[item] + 1)
        order = np.lexsort((begin, item, row))
        order = order[(high < first[row + 1])[order]]
        held = None
        for r, i, a, b in zip(*(x[order].tolist() for x in (row, item, begin, low))):
            if held and held[:2] == (r, i) and a <= held[3]:
                held = r, i, held[2], max(b, held[3])
            else:
                if held:
                    yield held
                held = r, i, a, b
        if held:
            yield held

    def best_stretch(self, item: int, words: list[int], starts: int) -> tuple[float, bool] | None:
        """Share of the item's words and whether its last ones are there, in the best stretch that is enough.

        The stretch begins at one of the first ``starts`` words.
        """
        wanted, reach = self.words[item], int(self.reach[item])
        known = set(wanted)

        def held(near: list[int]) -> tuple[float, bool] | None:
            share = common_subsequence(wanted, near) / len(wanted)
            if share < ENOUGH_WITH_ANSWER:
                return None
            answer = has_run(near, wanted[-ANSWER_WORDS:])
            return (share, answer) if share >= ENOUGH or answer else None

        most, best = held(words), None
        for at in range(starts if most else 0):
            if words[at] in known and (one := held(words[at:at + reach])):
                best = max(best or one, one)
                if best == most:
                    break
        return best


def _leaks(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            for at, end in row_blocks(batch["text"], BLOCK_BYTES):
                words, first = word_hashes(batch["text"].slice(at, end - at), lower=True)
                for row, item, begin, last in items.candidates(words, first):
                    near = words[begin:min(last + int(items.reach[item]), first[row + 1])].tolist()
                    if one := items.best_stretch(item, near, last - begin + 1):
                        best[at + row, item] = max(best.get((at + row, item), one), one)
            rows = pa.array([row for row, _ in best], pa.int64())
            yield pa.record_batch({"row": batch["row"].take(rows), "id": batch["id"].take(rows),
                                   "item_id": pa.array([items.ids[item] for _, item in best], pa.int64()),
                                   "share": pa.array([share for share, _ in best.values()], pa.float64()),
                                   "answer": pa.array([answer for _, answer in best.values()], pa.bool_())})
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in the texts of ``docs``.

    Returns one row per text and item found in it: the id, ``item_id``,
    ``share`` (of the item's words that the text has in their order) and
    ``answer`` (whether its last words are there in one piece), with ``row``,
    a hash of id and text.  Letters A-Z are compared in lower case.  Null and
    empty texts and items hold and match nothing.
    """
    texts = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text"))
    rows = [(r.item_id, word_hashes(pa.array([r.text], pa.string()), lower=True)[0])
            for r in benchmark.select("item_id", "text").distinct().collect()]
    ids, words = [i for i, w in rows if len(w)], [w for _, w in rows if len(w)]
    wanted = np.unique(buckets(np.concatenate([np.empty(0, np.uint64), *words])))
    items = Items(ids, words, bucket_counts(texts.select("text"), wanted))
    return (texts.mapInArrow(_leaks(items), "row long, id long, item_id long, share double, answer boolean")
            .withColumnRenamed("id", id_column))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("row")
