"""Token counts of the sections of a text.

Each text is encoded once, as a whole, so no token depends on where it is cut
into sections.  The byte-level vocabulary gives every token's length in bytes
and so its span in the text; spans are joined to sections by their position.
A token that lies across a boundary counts for the section in which it begins.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import text_bytes
from sluice.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts were split before pairs were merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEW_LINE = 10
LONG_GAP = re.compile(r"\s{1000,}")


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the length in bytes of each of its tokens."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    lengths[list(merges.values())] = [len(token) for token in merges]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}), lengths


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Tokens of a text.  Long white space is encoded apart from the rest, where the split would part them anyway.

    The split pattern keeps a note of each character of white space it has passed, and gives up on a million of them.
    """
    tokens, at = [], 0
    for gap in LONG_GAP.finditer(text):
        # the last character goes with the word that follows, if one does
        end = gap.end() - (gap.end() < len(text))
        tokens += [encoding.encode_to_numpy(text[at:gap.start()], disallowed_special=()),
                   np.array(encoding._core_bpe.encode_single_piece(text[gap.start():end].encode()), np.uint32)]
        at = end
    return np.concatenate([*tokens, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def section_counts(text: str, ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length in bytes, tokens and boundary-crossing tokens of each line of a text."""
    encoding, lengths = encoder(ranks)
    data, _ = text_bytes(pa.array([text]))
    starts = np.concatenate(([0], np.flatnonzero(data == NEW_LINE) + 1))
    starts = starts[:-1] if len(starts) > 1 and starts[-1] == len(data) else starts
    ends = np.append(starts[1:], len(data))
    token_ends = np.cumsum(lengths[encode(encoding, text)])
    token_starts = np.concatenate(([0], token_ends[:-1])) if len(token_ends) else token_ends
    section = np.searchsorted(starts, token_starts, "right") - 1
    crossing = token_ends > ends[section]
    return (starts, ends - starts, np.bincount(section, minlength=len(starts)),
            np.bincount(section[crossing], minlength=len(starts)))


def count_section_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of each line of each text.

    Returns one row per line, numbered from 0 in ``section``, with its first
    byte, its length in bytes with the line break, ``n_tokens`` and how many
    of those reach into a later line (``n_crossing``).  The counts of a text's lines add up
    to the length of its encoding.  A null or empty text is one section without
    tokens.  Control strings in a text are ordinary text.  The folder of
    the vocabulary defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    names = ("section", "first_byte", "n_bytes", "n_tokens", "n_crossing")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                counts = [section_counts(text.as_py() or "", ranks) for text in part["text"]]
                rows = np.repeat(np.arange(len(counts)), [len(c[0]) for c in counts])
                columns = [np.concatenate([np.arange(len(c[0])) for c in counts])]
                columns += [np.concatenate([c[k] for c in counts]) for k in range(4)]
                yield pa.record_batch({"id": part["id"].take(pa.array(rows))} | dict(zip(names, columns)))

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "id long, " + ", ".join(f"{n} long" for n in names)).withColumnRenamed("id", id_column)


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(read_table(spark, data_dir, "documents"))
