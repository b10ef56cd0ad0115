"""Document fingerprints whose likeness is the documents' weighted Jaccard similarity.

Consistent weighted sampling over word n-grams, weighted by how often a text
holds them.  Every unit of weight, which is one occurrence of an n-gram, throws
darts at the samples, one in each round; n-gram, occurrence and round alone
decide which sample a dart hits and how near its middle.  A sample keeps the
nearest dart of its earliest round.  Two texts keep the same one with a
probability equal to their generalised Jaccard similarity.  Long texts hit all
samples within a few rounds, so the work grows with a text's length only, not
with its length times the number of samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import stored
from sluice.llm.words import SEPARATORS
from sluice.tables import read_table

#: With so many samples, the standard error of a likeness is 0.045 at most.
SAMPLES, SIZE = 128, 5
#: Darts that a text throws at least.  A sample is missed by all of them once in a million times;
#: it is then left out, and likeness takes it for different.
DARTS = 14 * SAMPLES
#: The bits of a dart, from the highest: 7 for the sample it hits, 11 for its round, 45 for its distance.
SAMPLE_BIT, ROUND_BIT = 56, 45
#: The bits of a distance that tell a dart in a fingerprint.
TAG_BITS = 24
#: Documents whose order is worked out together, and parts of the id range that are divided separately.
STRETCH, PARTS = 250, 1000


def ordered_grams(words: Column, size: int = SIZE) -> Column:
    """Hashes of all word n-grams of a text, sorted; a text of fewer words has its whole word sequence as its one n-gram."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
    return F.sort_array(F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])))


def units_of_weight(ordered: Column, ends: Column) -> Column:
    """A hash for each occurrence of each n-gram, given where the runs of equal ones end."""
    return F.flatten(F.transform(ends, lambda end, i: F.transform(
        F.sequence(F.lit(1), end - F.coalesce(F.get(ends, i - 1), F.lit(0))), lambda k: F.xxhash64(F.get(ordered, end - 1), k))))


def thrown_darts(units: Column) -> Column:
    """The darts that units of weight throw, ordered by sample, round and distance."""
    distance = (1 << ROUND_BIT) - 1
    rounds = F.sequence(F.lit(0), F.ceil(F.lit(DARTS) / F.size(units)).cast("int") - 1)
    return F.sort_array(F.flatten(F.transform(rounds, lambda r: F.transform(
        units, lambda unit: F.shiftrightunsigned(F.xxhash64(unit, r), 1).bitwiseAND((127 << SAMPLE_BIT) + distance)
        .bitwiseOR(F.shiftleft(r.cast("long"), ROUND_BIT))))))


def fingerprint_texts(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """Fingerprint the text of each row.

    Returns the columns ``keys`` and ``samples``, an array of numbers that tell sample and dart; texts without words have an empty one.
    """
    words, grams, ends, units, darts = (F.col(f"__{name}") for name in ("words", "grams", "ends", "units", "darts"))
    # one step after the other, as each uses the result of the one before several times
    rows = texts.select(*keys, F.transform(F.filter(F.split(F.coalesce(F.col(text_column), F.lit("")), f"[{SEPARATORS}]+"),
                                                    lambda w: w != ""), lambda w: F.xxhash64(w)).alias("__words"))
    rows = rows.select(*keys, F.when(F.size(words) > 0, ordered_grams(words)).alias("__grams"))
    rows = rows.select(*keys, "__grams", F.filter(F.sequence(F.lit(1), F.size(grams)), lambda i: (i == F.size(grams)) | (
        F.get(grams, i) != F.get(grams, i - 1))).alias("__ends"))
    rows = rows.select(*keys, units_of_weight(grams, ends).alias("__units"))
    rows = rows.select(*keys, thrown_darts(units).alias("__darts"))
    first = F.filter(darts, lambda dart, i: (i == 0) | (dart.bitwiseXOR(F.get(darts, i - 1)) >= 1 << SAMPLE_BIT))
    samples = F.transform(first, lambda dart: F.shiftright(dart, SAMPLE_BIT - TAG_BITS).bitwiseAND(127 << TAG_BITS)
                          .bitwiseOR(dart.bitwiseAND((1 << TAG_BITS) - 1)).cast("int"))
    return rows.select(*keys, F.coalesce(samples, F.array().cast("array<int>")).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples; two texts without words are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)


def printed(samples: Column) -> Column:
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s), 8, "0")), "")


def stretches(docs: DataFrame) -> Column:
    """Numbers the stretches of ids that hold about ``STRETCH`` documents each; null ids are the first.

    The range of ids is cut into parts of equally many documents and each part
    into equal widths, so a few ids far from all others make no stretch larger.
    """
    n = docs.count()
    parts = max(1, min(PARTS, n // STRETCH))
    edges = docs.agg(F.percentile_approx("id", [k / parts for k in range(parts + 1)], 10 * PARTS)).first()[0] or [0, 0]
    per_part = max(1, n // parts // STRETCH)
    widths = [max(1, -(-(high - low) // per_part)) for low, high in zip(edges, edges[1:])]
    part = F.greatest(F.size(F.filter(F.array(*[F.lit(e) for e in edges[:-1]]), lambda e: e <= F.col("id"))) - 1, F.lit(0))
    inside = F.floor((F.col("id") - F.get(F.array(*map(F.lit, edges)), part)) / F.get(F.array(*map(F.lit, widths)), part))
    return F.when(F.col("id").isNull(), -1).otherwise(part * (per_part + 1) + F.least(F.greatest(inside, F.lit(0)), F.lit(per_part))).cast("long")


def with_next(docs: DataFrame) -> DataFrame:
    """Number the documents (``id``, ``text``) by id and give each the text of the next; the last gets the first's.

    Stretches of ids are ordered separately and then joined end to end: ``stretch``
    and ``place`` (from 1) tell a document's place, and ``following`` the stretch
    that comes next, after the last one the first.  Null ids come first.
    """
    placed = docs.withColumn("stretch", stretches(docs))
    order = Window.partitionBy("stretch").orderBy("id", F.xxhash64("text"))
    placed = placed.select("stretch", F.row_number().over(order).alias("place"), "id", "text",
                           F.lead("text").over(order).alias("next"), F.lead(F.lit(True)).over(order).alias("inside"))
    along = Window.orderBy("stretch")
    followed = docs.select(stretches(docs).alias("stretch")).distinct().select("stretch", F.coalesce(
        F.lead("stretch").over(along), F.first("stretch").over(along)).alias("following"))
    heads = (placed.where("place = 1").select(F.col("stretch").alias("following"), F.col("text").alias("head"))
             .join(followed, "following"))
    return placed.join(heads, "stretch").select(
        "stretch", "following", "place", "id", "text", F.when(F.col("inside"), F.col("next")).otherwise(F.col("head")).alias("next"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (``id``, ``text``) and the same one with its second half replaced by the next one's start.

    A null text is an empty one, and an empty table gives no rows.
    """
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - half), F.substring(F.col("next"), F.lit(1), half))
    versions = with_next(docs).withColumn("edited", edited).select("stretch", "following", "place", "id", F.explode(F.array(
        F.struct(F.lit(0).alias("version"), F.col("text"), n_chars.cast("long").alias("n_chars"), F.lit(None).cast("string").alias("sha")),
        F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"), n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("sha"))
    )).alias("v")).select("stretch", "following", "place", "id", "v.*")
    made = stored(fingerprint_texts(versions, ["stretch", "following", "place", "id", "version", "n_chars", "sha"]), "fingerprints")
    # a document's two versions follow each other, then come those of the next one
    order = Window.partitionBy("stretch").orderBy("place", "version")
    rows = made.withColumns({"edited_sha256": F.lead("sha", 1).over(order), "edited": F.lead("samples", 1).over(order),
                             "next": F.lead("samples", 2).over(order)}).where("version = 0")
    heads = made.where("place = 1 and version = 0").select("stretch", F.col("samples").alias("head"))
    followed = made.select("stretch", "following").distinct()
    heads = followed.join(heads.withColumnRenamed("stretch", "following"), "following").select("stretch", "head")
    rows = rows.join(heads, "stretch").withColumn("next", F.coalesce("next", "head"))
    return rows.select("id", "n_chars", "edited_sha256", printed(F.col("samples")).alias("fingerprint"),
                       printed(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("samples"), F.col("edited")).alias("near_edited"),
                       likeness(F.col("samples"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return compare_with_edited(docs).withColumnRenamed("id", "doc_id")
