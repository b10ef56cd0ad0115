"""Removal of repeated strings against a dictionary of all windows."""

import hashlib
import random
from collections import Counter

from sluice.llm.suffix_index import SuffixIndex, drop_repeated_strings, repeated_string_removal

SCHEMA = "doc_id long, text string, row string, n long"


def plain_removal(texts, width):
    """For each text: removed bytes, runs of them, and the rest."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[s:s + width]) for t in texts for s in range(len(t) - width + 1))
    found = []
    for t in texts:
        gone, until = bytearray(len(t)), 0
        for s in range(len(t)):
            if s <= len(t) - width and seen[hash(t[s:s + width])] > 1:
                until = s + width
            gone[s] = s < until
        spans = sum(g and not b for g, b in zip(gone, b"\0" + gone))
        found.append((sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return found


def rows_of(df):
    return sorted((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect())


def some_texts():
    """Made-up texts with copies, edited copies, a common passage, periodic parts and odd rows."""
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage, base = letters(150), letters(900)
    texts = [letters(rng.randint(0, 600)) for _ in range(30)]
    texts += [letters(80) + passage + letters(80) for _ in range(25)]
    for _ in range(20):
        at = rng.randrange(len(base))
        texts.append(base[:at] + letters(rng.randint(0, 3)) + base[at + 1:])
    texts += [base, base, None, "", "é" * 500, "ab" * 300, letters(70) + "x" * 64, "x" * 63, "x" * 65 + letters(9)]
    return texts + [letters(300) + base[100:400] + letters(30) + base[100:400]]


def test_matches_all_windows(spark):
    texts = some_texts()
    df = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], SCHEMA)
    expected = sorted((i, *r) for i, r in enumerate(plain_removal(texts, 64)))
    assert rows_of(drop_repeated_strings(df, width=64)) == expected
    assert rows_of(drop_repeated_strings(df, width=64, batches=1, crowd=3)) == expected


def test_repeated_rows_and_long_texts(spark):
    """Windows that lie across two chunks of a long text are found, and equal rows count as copies."""
    rng = random.Random(4)
    long = "".join(rng.choices("abcdefgh", k=300_000))
    texts = [long, long[131_000:131_500], "y" * 5 + long[:400], "short", "short", long[5000:5401]]
    df = spark.createDataFrame([(1, t, "r", 1) for t in texts + ["z" * 399, long[5000:5401]]], SCHEMA)
    expected = sorted((1, *r) for r in plain_removal(texts + ["z" * 399, long[5000:5401]], 400))
    assert rows_of(drop_repeated_strings(df)) == expected


def test_levels_grow_in_powers_of_two(spark):
    index, seen = SuffixIndex(), []
    for k in range(7):
        batch = [k, k, 100 + k, 99 + k]
        found = {r.suffix for r in index.add(spark.createDataFrame([(v,) for v in batch], "suffix long")).collect()}
        assert found == {v for v in batch if batch.count(v) > 1 or v in seen}
        seen += batch
    assert [size for size, _ in index.levels] in ([4, 2, 1], [4, 1, 1, 1])


def test_empty_table(spark):
    assert drop_repeated_strings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_table(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    found = plain_removal([r.text for r in rows], 400)
    expected = sorted((r.doc_id, len((r.text or "").encode()), gone, spans, hashlib.sha256(kept).hexdigest())
                      for r, (gone, spans, kept) in zip(rows, found))
    assert sorted(map(tuple, repeated_string_removal(spark, odd_dir).collect())) == expected
