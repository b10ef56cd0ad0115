"""The corpus pipeline on planted cases, and link scores and token counts against direct calculations."""

import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from sluice.llm import link_graph, tokens

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A made-up corpus: 150 clean texts (0-149), toxic ones (200-239), near copies of text 3, a leaked question, empty texts."""
    draw = random.Random(21)
    words = [f"word{i}" for i in range(3000)]

    def text(n=60):
        return " ".join(draw.choices(words, k=n))

    clean = {i: text() for i in range(150)}
    item = text(20)
    planted = {200 + i: f"{text(59)} awfulword" for i in range(40)}
    planted |= {300 + i: " ".join(clean[3].split()[:-1] + [f"other{i}"]) for i in range(3)}
    planted |= {400: f"{text(20)} {item} {text(20)}", 500: None, 501: ""}
    rows = [(i, t, "en", f"source{i % 2}") for i, t in (clean | planted).items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0) for i in range(100)] + [(200 + i, 1) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_filters_reject_what_they_should_and_nothing_else(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    left = {r.doc_id for r in docs.collect()}
    gone = {"toxicity": set(range(200, 240)), "near duplicates": {300, 301, 302}, "benchmark leaks": {400}}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, corpus)
        left -= gone[name]
        assert sorted(r.doc_id for r in docs.collect()) == sorted(left), name
        assert docs.columns == ["doc_id", "text", "lang", "source"]


def test_mix_of_what_is_left_is_sharded(spark, corpus):
    """Both sources hold 75 texts of 60 words; one may be taken twice, which leaves one copy each for the other."""
    result = corpus_pipeline.run(spark, corpus).select("doc_id", "shard").collect()
    copies = Counter(r.doc_id for r in result if r.doc_id < 500)
    assert all(copies[i] == 2 for i in range(0, 150, 2))
    assert set(copies) <= set(range(150)) and 74 <= sum(copies[i] for i in range(1, 150, 2)) <= 75
    assert {r.shard for r in result} <= set(range(corpus_pipeline.SHARDS))


def test_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_link_scores_match_the_solved_equations(spark):
    """Scores are the fixed point of: a share to the seeds, the rest along the links (against them for distrust)."""
    draw = random.Random(8)
    names = [f"h{i}" for i in range(12)]
    links = {(a, b): draw.randint(1, 4) for a in range(10) for b in draw.sample(range(12), 3) if a != b}
    pages = [(names[0], "allow"), (names[0], "allow"), (names[3], "allow"), (names[7], "block"), (names[5], None)]
    found = link_graph.host_scores(
        spark.createDataFrame(pages, "host string, verdict string"),
        spark.createDataFrame([(names[a], names[b], n) for (a, b), n in links.items()], "a string, b string, n long")).collect()
    counts = np.zeros((12, 12))
    for (a, b), n in links.items():
        counts[a, b] = n
    for kind, ways, seeds in (("trust", counts, {0: 2 / 3, 3: 1 / 3}), ("distrust", counts.T, {7: 1.0})):
        shares = ways / np.maximum(ways.sum(axis=1, keepdims=True), 1)
        start = np.array([seeds.get(i, 0.0) for i in range(12)])
        scores = np.linalg.solve(np.eye(12) - link_graph.FOLLOWED * shares.T, start)
        got = {r.host: r[kind] for r in found}
        assert [got.get(n, 0.0) for n in names] == pytest.approx(list(scores / scores.sum()), abs=1e-3)


def test_tokens_count_for_the_line_in_which_they_begin(spark):
    texts = ["one line", "first line\nsecond  line\n\n\n  indented\n", "\n\n\n", "naïve café\n日本語のテキスト\n🙂🙂 end", "", None, "a\r\nb \n c"]
    found = tokens.count_section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {(r.doc_id, r.section): (r.n_tokens, r.n_crossing) for r in found}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY), "rb") as file:
        encoding, _ = tokens.encoder(file.read())
    expected = {}
    for doc, text in enumerate(texts):
        lines = (text or "").encode().splitlines(keepends=True)
        line_of = [k for k, line in enumerate(lines) for _ in line]
        expected |= {(doc, k): [0, 0] for k in range(max(1, len(lines)))}
        at = 0
        for token in encoding.encode(text or "", disallowed_special=()):
            end = at + len(encoding.decode_single_token_bytes(token))
            expected[doc, line_of[at]][0] += 1
            expected[doc, line_of[at]][1] += line_of[end - 1] != line_of[at]
            at = end
    assert got == {k: tuple(v) for k, v in expected.items()}
