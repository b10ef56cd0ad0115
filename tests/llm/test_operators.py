"""Each operator against a plain version, over small invented texts with nulls, empties, ties and repeats."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.llm import fingerprints, leaks, link_graph, mixing, overlap, sharding, substrings, tokens, toxicity
from sluice.llm.words import word_count
from tests.conftest import spark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, anchor int, node string"


def texts():
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    out = [" ".join(draw.choices(words, k=draw.choice([3, 40, 120, 300]))) for _ in range(40)]
    near = out[5].split() if len(out[5].split()) > 60 else " ".join(out[:6]).split()
    out += [" ".join(near), " ".join(near[:-2] + ["new"]), " ".join(near), " ".join(out[1].split() + near[:70])]
    return out + ["a " * 200 + "b " * 90, "c " + "a " * 120 + "b " * 60, "", None, " \t\n", "Two Words", "two  words", "x" * 70_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 1, "clash", 2, "clash") for i, t in enumerate(texts())]
    rows += [rows[40], (None, "no id at all", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def pairs(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def test_repeated_runs(docs):
    all_words = [(1 << 63 if d is None else d, (t or "").split()) for d, t in pairs(docs)]
    least = {}
    for d, words in all_words:
        for i in range(len(words) - 49):
            key = tuple(words[i:i + 50])
            least[key] = min(d, least.get(key, d))
    expected = []
    for d, words in all_words:
        gone = {j for i in range(len(words) - 49) if least[tuple(words[i:i + 50])] < d for j in range(i, i + 50)}
        expected.append((d, " ".join(w for j, w in enumerate(words) if j not in gone)))
    got = [(1 << 63 if r.doc_id is None else r.doc_id, r.kept_text) for r in substrings.drop_repeated_runs(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_similar_groups(docs):
    sets = []
    for d, t in pairs(docs):
        words = (t or "").lower().split()
        sets.append((d, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = [(d, len(s), min((e for (e, _), g in zip(sets, group) if g == group[i] and e is not None), default=None))
                for i, (d, s) in enumerate(sets)]
    got = [tuple(r)[:3] for r in overlap.similar_groups(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    kept = overlap.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {e[2] for e in expected}


def test_large_groups_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK", 4)
    # a chain in which only neighbours are similar enough
    words = [f"b{i}" for i in range(400)]
    rows = [(k, " ".join(words[12 * k:12 * k + 120])) for k in range(18)]
    got = overlap.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_mix_meets_targets(docs):
    mixed = mixing.mix_sources(docs, word_count(F.col("text"))).collect()
    again = mixing.mix_sources(docs.repartition(5), word_count(F.col("text"))).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again)) and len(mixed) == docs.count()
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        taken = sum(r.copies * r["size"] for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own)
        assert own[0].target <= 2 * own[0].source_size and max(r.copies for r in own) <= 2


def test_shards(docs):
    got = sharding.shard_documents(docs, shards=4).collect()
    assert len(got) == docs.count()
    for shard in {r.shard for r in got}:
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(900)]
    rows = [(0, " ".join(words[:600])), (1, " ".join(words[:600])), (2, " ".join(words[200:800])), (3, ""), (4, None)]
    made = fingerprints.fingerprint_texts(spark.createDataFrame(rows, "k long, text string"), ["k"])
    by = {r.k: r.samples for r in made.collect()}
    assert by[0] == by[1] and by[3] == by[4] == []
    assert abs(sum(a == b for a, b in zip(by[0], by[2])) / len(by[0]) - 0.5) < 0.15


def test_likeness_is_close_to_weighted_jaccard(spark):
    draw = random.Random(2)
    rows, true = [], []
    for k in range(60):
        # runs of one word repeat their n-grams, more often in one text than in the other
        runs = [("w%d_%d " % (k, i)) * draw.randint(5, 12) for i in range(40)]
        other = [r if draw.random() < 0.4 else r.split()[0] + " " + r * draw.randint(1, 2) for r in runs]
        pair = ["".join(runs), "".join(other)]
        a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in map(str.split, pair))
        true.append((a & b).total() / (a | b).total())
        rows += [(k, side, text) for side, text in enumerate(pair)]
    texts = fingerprints.fingerprint_texts(spark.createDataFrame(rows, "k long, side int, text string"), ["k", "side"])
    by = {(r.k, r.side): r.samples for r in texts.collect()}
    errors = [sum(x == y for x, y in zip(by[k, 0], by[k, 1])) / len(by[k, 0]) - t for k, t in enumerate(true)]
    assert abs(sum(errors)) / len(errors) < 0.02
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.06


def test_fingerprinting_grows_with_the_text_alone(spark):
    """A long text throws one dart per n-gram, not one for each sample; a short one as many as the samples need."""
    texts = spark.createDataFrame([(n, list(range(n))) for n in (1, 400, 5000)], "n int, units array<long>")
    thrown = dict(texts.select("n", F.size(fingerprints.thrown_darts(F.col("units")))).collect())
    assert thrown == {1: fingerprints.DARTS, 400: 2000, 5000: 5000}


def test_edited_documents_and_their_neighbours(spark):
    """Ids are far apart, so that most stretches of them hold few documents or none."""
    draw = random.Random(8)
    texts = {i * i: " ".join(draw.choices(["one", "two", "three", "four", "é"], k=draw.randint(0, 90))) for i in range(60)}
    texts |= {10**15: "last of all", -10**12: None, 7: texts[1]}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    plain = {i: texts[i] or "" for i in sorted(texts)}
    ids = list(plain)
    for stretch in (2000, 3):
        fingerprints.STRETCH, before = stretch, fingerprints.STRETCH
        try:
            found = {r.id: r for r in fingerprints.compare_with_edited(docs).collect()}
        finally:
            fingerprints.STRETCH = before
        assert sorted(found) == ids
        for i, after in zip(ids, ids[1:] + ids[:1]):
            text, half = plain[i], len(plain[i]) // 2
            edited = text[:len(text) - half] + plain[after][:half]
            assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
            assert (found[i].near_next == 1) == (found[i].fingerprint == found[after].fingerprint)
        assert found[7].fingerprint == found[1].fingerprint != found[4].fingerprint
    assert fingerprints.compare_with_edited(docs.limit(0)).collect() == []


def test_documents_far_from_all_others_do_not_crowd_the_rest(spark):
    docs = spark.range(20_000).union(spark.createDataFrame([(10**15,)], "id long"))
    sizes = [r["count"] for r in docs.groupBy(fingerprints.stretches(docs).alias("s")).count().collect()]
    assert max(sizes) <= 2 * fingerprints.STRETCH


def test_lexicon_finds_disguised_words(spark):
    draw = random.Random(3)
    clean = [" ".join(draw.choices(["river", "stone", "cloud", "paper"], k=50)) for _ in range(60)]
    rows = [(t, 0) for t in clean] + [(t + " awfulword", 1) for t in clean[:30]] + [(None, 0), ("", 1)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert lexicon.score("stone аwfu1w0rd river") > 0.5 > lexicon.score(clean[0]) == lexicon.score(None)


def test_lexicon_finds_short_words(spark):
    """A made-up word of three letters marks the toxic texts; longer words that begin with it do not."""
    draw = random.Random(4)
    clean = [" ".join(draw.choices(["river", "stone", "xuqarium", "paper"], k=50)) for _ in range(60)]
    rows = [(t, 0) for t in clean] + [(t + " xuq", 1) for t in clean[:30]]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert lexicon.score("what a xuq river") > 0.5 > lexicon.score("what a xuqarium river")


def test_lexicon_reads_a_bounded_sample(spark):
    docs = spark.createDataFrame([(i, "xuqword" if i % 2 else "stone") for i in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    assert toxicity.lexicon_from_labels(docs, labels, sample=60).score("xuqword") > 0.5
    assert toxicity.lexicon_from_labels(docs, labels.limit(0)).terms == {}


def test_leaks(spark):
    draw = random.Random(5)
    words = [f"v{i}" for i in range(3000)]
    items = [" ".join(draw.choices(words, k=k)) for k in (16, 30, 55)]
    rows = [(i, " ".join(draw.choices(words, k=300))) for i in range(60)]
    rows += [(100 + i, f"{rows[i][1]} {t.upper()} {rows[i + 5][1]}") for i, t in enumerate(items)] + [(200, None), (201, "")]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame(list(enumerate(items)) + [(9, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 0), (101, 1), (102, 2)}


def test_leaks_in_a_few_short_texts(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    for rows in ([(1, f"before it {item} after it"), (2, "nothing of the kind is here")],
                 [(1, f"before it {item} after it")] + [(10 + i, " ".join(f"t{i * 7 + k}" for k in range(30))) for i in range(60)]):
        found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                 spark.createDataFrame([(0, item)], "item_id long, text string"))
        assert [(r.doc_id, r.item_id, r.share, r.answer) for r in found.collect()] == [(1, 0, 1.0, True)]


def reworded_passages():
    """Made-up items, and texts that each hold one of them with a part of its words replaced, left out or moved apart."""
    draw = random.Random(11)
    words = [f"v{i}" for i in range(4000)]
    common = [1 / (i + 10) for i in range(4000)]
    items = [" ".join(draw.choices(words, common, k=k)) for k in (3, 15, 20, 27, 36, 45, 59)]
    rows = []
    for n in range(240):
        wanted = draw.choice(items).split()
        kept = set(draw.sample(range(len(wanted)), round(draw.choice([0.5, 0.6, 0.7, 0.8]) * len(wanted))))
        if n % 2:
            kept = set(range(len(wanted) - 5, len(wanted))) | set(sorted(kept)[:len(kept) - 5])
        said = []
        for i, word in enumerate(wanted):
            said += [word] if i in kept else draw.choices(words, common, k=draw.choice([0, 1, 1, 2]))
        around = draw.choices(words, common, k=60)
        rows.append((n, " ".join(around[:30] + said + around[30:])))
    return items, rows


def test_reworded_leaks_match_brute_force(spark):
    items, rows = reworded_passages()
    expected = {}
    for n, text in rows:
        text = text.split()
        for k, item in enumerate(items):
            item = item.split()
            for at in range(len(text)):
                near = text[at:at + 2 * len(item)]
                if near[0] not in item:
                    continue
                longest = [0] * (len(item) + 1)
                for word in near:
                    before = longest[:]
                    for i, other in enumerate(item):
                        longest[i + 1] = before[i] + 1 if word == other else max(before[i + 1], longest[i])
                share, answer = longest[-1] / len(item), f" {' '.join(item[-5:])} " in f" {' '.join(near)} "
                if share >= 0.7 or share >= 0.5 and answer:
                    expected[n, k] = max(expected.get((n, k), (0.0, False)), (share, answer))
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.share, r.answer) for r in found.collect()} == expected
    assert len(expected) > 120


def test_rules_and_links(spark):
    rows = [(1, "http://A.com/x", '<a href="http://b.org/">'), (2, "http://b.org/", None), (3, "http://c.net/es/1", ""),
            (4, "http://d.org", '<a href="//c.net/">'), (5, None, None), (6, "http://www.example.com/en/a?b", ""),
            (7, "http://m.example.com/en/a", "")]
    got = {r.page_id: (r.rule, r.verdict) for r in link_graph.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("com/", "allow"), 2: (None, "allow"), 3: ("net/es/", "block"), 4: (None, "block"), 5: (None, "allow"),
                   6: ("www.example.com/en/", "allow"), 7: ("example.com/en/", "block")}


def test_section_tokens_add_up(docs):
    counts = tokens.count_section_tokens(docs.where("doc_id is not null")).collect()
    sizes = {d: len((t or "").encode()) for d, t in pairs(docs)}
    assert {r.doc_id for r in counts} == {d for d in sizes if d is not None}
    assert all(sizes[r.doc_id] >= r.first_byte + r.n_bytes for r in counts)


@pytest.mark.parametrize("run", [
    substrings.drop_repeated_runs, overlap.similar_groups, tokens.count_section_tokens,
    lambda d: mixing.mix_sources(d, F.lit(1)), lambda d: sharding.shard_documents(d, 4),
    lambda d: leaks.find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_table(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_digest_of_kept_text(docs):
    kept = substrings.drop_repeated_runs(docs).where("doc_id = 0").select("kept_text", F.sha2("kept_text", 256)).first()
    assert kept[1] == hashlib.sha256(kept[0].encode()).hexdigest()


def test_long_white_space_is_encoded_like_any_other():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY), "rb") as file:
        encoding, lengths = tokens.encoder(file.read())
    for text in ("a" + " " * 3000 + "b  c", " " * 1500, "x\n" * 3 + "\n" * 2000 + "\t y" + " " * 1200, "no gap"):
        assert tokens.encode(encoding, text).tolist() == encoding.encode(text, disallowed_special=())
    assert lengths[tokens.encode(encoding, "a" + " " * 2_000_000 + "b")].sum() == 2_000_002


def test_shards_stay_even_when_an_id_is_far_from_all_others(spark):
    rows = [(i, f"text {i} " * 5, "en", "s") for i in [*range(2000), 10**15]]
    made = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shards=8)
    sizes = [r.size for r in made.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)


def test_small_sources_reach_their_targets(spark):
    """Ten sources of 50 documents, a few of them very long."""
    draw = random.Random(9)
    rows = [(50 * s + i, "w " * (draw.randint(1, 60) if i % 16 else 900), f"s{s}") for s in range(10) for i in range(50)]
    made = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), word_count(F.col("text")))
    found = made.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target")).collect()
    assert len(found) == 10 and all(abs(r.taken - r.target) < 0.03 * r.target for r in found)
    assert made.count() == 500 and made.agg(F.max("copies")).first()[0] <= 2
