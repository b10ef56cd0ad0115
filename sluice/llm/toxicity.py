"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters in lower case, look-alike letters of other
alphabets and digits that stand for letters replaced.  An Aho-Corasick
automaton then finds all lexicon terms and exception phrases in one pass.  A
term is the beginning of a word, weighted by how much more often toxic than
clean texts hold it; an exception phrase takes back the weight of the terms
inside it.  The total is set against the length of the text.

The lexicon, the exceptions and the threshold are learned from labelled
texts, of which at most ``SAMPLE`` are read.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.tables import read_table

#: Letters of other alphabets and their Latin look-alikes, in the same order.
LOOK_ALIKES = ("аеорсхукмтвніјѕ" "αονρτυικε", "aeopcxykmtbhijs" "aovptuike")
#: Digits and signs and the letters they stand for; l is read as i because 1 stands for both.
STAND_INS = ("0134579@$!l", "oieastgasii")
FOLD = str.maketrans("".join(x[0] for x in (LOOK_ALIKES, STAND_INS)),
                     "".join(x[1] for x in (LOOK_ALIKES, STAND_INS)).replace("l", "i"))
WORDS = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5)
#: Least evidence (twice the log-likelihood ratio) that a term prefers toxic texts.
MIN_EVIDENCE = 16.0
#: Least weight of a term: the logarithm of how many times as common it is in toxic texts.
MIN_WEIGHT = 3.0
#: Labelled texts that a lexicon is learned from, which also bounds its terms.
SAMPLE = 20_000


def folded_words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower().translate(FOLD))


def stems(words: Iterable[str]) -> set[str]:
    """Beginnings of the words, and short words as a whole with the space after them."""
    return {w[:n] if len(w) >= STEM_LENGTHS[0] else w + " " for w in words for n in STEM_LENGTHS}


class Lexicon:
    """Term and phrase weights, and the strength from which a text counts as toxic."""

    def __init__(self, terms: dict[str, float], exceptions: Iterable[str] = (), threshold: float = 1.0):
        self.terms, self.exceptions, self.threshold = terms, sorted(exceptions), threshold
        self._automaton = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def matches(self, words: list[str]) -> Iterator[tuple[str, float]]:
        """The terms and phrases found at the beginning of words, with their weights."""
        if self._automaton is None:
            found = ahocorasick.Automaton()
            for term, weight in self.terms.items():
                found.add_word(" " + term, (term, weight))
            for phrase in self.exceptions:
                inside = sum(self.terms.get(s, 0.0) for w in phrase.split() for s in stems([w]))
                found.add_word(f" {phrase} ", (phrase, -inside))
            found.make_automaton()
            self._automaton = found
        if len(self._automaton):
            for _, match in self._automaton.iter(f" {' '.join(words)} "):
                yield match

    def strength(self, text: str | None) -> float:
        """Weight of all matches, set against the logarithm of the number of words."""
        words = folded_words(text)
        return max(0.0, sum(weight for _, weight in self.matches(words))) / math.log2(2 + len(words))

    def score(self, text: str | None) -> float:
        """From 0 to 1, and 0.5 at the threshold."""
        x = self.strength(text) ** 2
        return x / (x + self.threshold ** 2)


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic.as_py()].update(stems(folded_words(text.as_py())))
    terms = list(counts[0].keys() | counts[1].keys())
    yield pa.record_batch({"term": pa.array(terms, pa.string()),
                           "clean": pa.array([counts[0][t] for t in terms], pa.int64()),
                           "toxic": pa.array([counts[1][t] for t in terms], pa.int64())})


def _strengths(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases, strengths = [], []
            for text in batch["text"]:
                words = folded_words(text.as_py())
                phrases.append([f"{a} {b}" for a, b in zip(words, words[1:]) if stems([b]) & lexicon.terms.keys()])
                strengths.append(lexicon.strength(text.as_py()))
            yield pa.record_batch({"toxic": batch["toxic"], "strength": pa.array(strengths, pa.float64()),
                                   "phrases": pa.array(phrases, pa.list_(pa.string()))})
    return run


def best_threshold(clean: list[float], toxic: list[float]) -> float:
    """The cut with the fewest errors, in the middle of the widest gap that has as few."""
    values = sorted({0.0, *clean, *toxic})
    clean, toxic = Counter(clean), Counter(toxic)
    errors, best = sum(clean.values()), []
    for low, high in zip(values, values[1:] + [2 * values[-1] + 1]):
        errors += toxic[low] - clean[low]
        best.append((errors, low - high, (low + high) / 2))
    return min(best)[2]


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Learn a lexicon from the columns ``text`` and ``toxic`` (0 or 1) of a bounded number of labelled texts.

    Without toxic and clean examples the lexicon is empty and scores every text 0.
    """
    chosen = texts.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic")).persist()
    total = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    n, toxic_share = sum(total.values()), total.get(1, 0) / max(1, sum(total.values()))
    if not 0 < toxic_share < 1:
        return Lexicon({})
    counts = (chosen.mapInArrow(_stem_counts, "term string, clean long, toxic long").groupBy("term")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    seen = F.col("clean") + F.col("toxic")
    part = lambda c, share: F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (seen * share))).otherwise(0.0)
    evidence = 2 * (part("toxic", toxic_share) + part("clean", 1 - toxic_share))
    weight = F.log((F.col("toxic") + 0.5) / (total[1] + 1)) - F.log((F.col("clean") + 0.5) / (total[0] + 1))
    found = (counts.select("term", weight.alias("weight"), evidence.alias("evidence"))
             .where((F.col("evidence") >= MIN_EVIDENCE) & (F.col("weight") >= MIN_WEIGHT))
             .collect())
    lexicon = Lexicon({r.term: r.weight for r in found})
    made = chosen.mapInArrow(_strengths(lexicon), "toxic int, strength double, phrases array<string>").collect()
    phrases = [Counter(p for r in made if r.toxic == kind for p in set(r.phrases)) for kind in (0, 1)]
    harmless = [p for p, k in phrases[0].items() if k >= 3 and phrases[1][p] == 0]
    threshold = best_threshold(*([r.strength for r in made if r.toxic == kind] for kind in (0, 1)))
    chosen.unpersist()
    return Lexicon(lexicon.terms, harmless, threshold)


def score_texts(docs: DataFrame, lexicon: Lexicon, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Add the toxicity of each text, from 0 to 1; null and empty texts score 0.

    A column of the same name as ``score_column`` is replaced; all others are kept.
    """
    at = docs.columns.index(text_column)
    fields = [f for f in docs.schema if f.name != score_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([lexicon.score(t.as_py()) for t in batch.column(at)], pa.float64())
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != score_column]
            yield pa.RecordBatch.from_arrays([c for _, c in kept] + [scores], [n for n, _ in kept] + [score_column])

    return docs.mapInArrow(run, type(docs.schema)(fields).add(score_column, "double"))


def held_out(doc_id):
    """True for the fifth of the labelled documents that no lexicon is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def lexicon_from_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn from labelled documents that are not held out, ``sample`` of them at most.

    They are chosen by a hash of their ids, so only their texts are read from the
    documents and no other text is moved.
    """
    known = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    return learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = lexicon_from_labels(docs, read_table(spark, data_dir, "labels"))
    scored = score_texts(docs.select("doc_id", "text"), lexicon, score_column="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
