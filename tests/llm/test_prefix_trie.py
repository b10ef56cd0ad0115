"""The trie of conversation beginnings against a dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

import sluice.llm.prefix_trie as trie
from sluice.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int"


def plain_trie(conversations):
    """Nodes of a dict from id to its list of (role, text), as sorted tuples."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for d in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:d])].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    totals = {}
    for prefix in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[prefix]]
        words = len(prefix[-1][1].encode().split()) if prefix else 0
        totals[prefix] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[prefix]) - 1) * words)
    rows = []
    for prefix, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(prefix))
        rows.append((ids[0], len(prefix), members[prefix[:-1]][0] if prefix else -1, len(ids), len(children[prefix]),
                     *totals[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def rows_of(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def turns_of(conversations):
    return [(i, t, role, text, 7) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]


def some_conversations(n=300):
    """Made-up chats from few phrases, so that many begin alike; a tenth are copies and one is long."""
    rng = random.Random(5)
    say = lambda t: ("user" if t % 2 == 0 else "assistant", " ".join(rng.choice(["yes", "no", "why not"]) for _ in range(rng.randint(0, 2))))
    found = {i * 1000: [say(t) for t in range(rng.randint(1, 6))] for i in range(n)}
    found |= {i * 1000 + 1: found[0] for i in range(n // 10)}
    found[77] = [say(t) for t in range(150)]
    return found


def test_matches_all_prefixes(spark):
    conversations = some_conversations()
    assert rows_of(prefix_trie(spark.createDataFrame(turns_of(conversations), SCHEMA))) == plain_trie(conversations)


def test_a_full_sketch_changes_nothing(spark):
    """With far too few cells, nearly all beginnings look shared and are counted exactly."""
    conversations = some_conversations(60)
    turns = spark.createDataFrame(turns_of(conversations), SCHEMA)
    screened = trie.screen(trie.conversation_prefixes(turns), largest_row=64)
    assert screened.where("alone").count() < screened.count() / 20
    assert rows_of(prefix_trie(turns, largest_row=64)) == plain_trie(conversations)


def test_screening_never_calls_a_shared_beginning_alone(spark):
    found = trie.screen(trie.conversation_prefixes(spark.createDataFrame(turns_of(some_conversations()), SCHEMA)))
    groups = defaultdict(list)
    for r in found.collect():
        groups[r.depth, r.a, r.b].append(r.alone)
    assert all(len(g) == 1 for g in groups.values() if any(g))
    singles = [g[0] for g in groups.values() if len(g) == 1]
    assert sum(singles) > 0.9 * len(singles)


def test_nulls_gaps_and_conversations_without_turns(spark):
    turns = [(1, None, None, None, 0), (1, 5, "user", "b", 0), (2, 3, "", "", 0), (2, 9, "user", "b", 0), (None, 1, "user", "x", 0)]
    ids = spark.createDataFrame([(1,), (8,), (9,), (None,)], "conv_id long")
    got = rows_of(prefix_trie(spark.createDataFrame(turns, SCHEMA), ids))
    both = [("", ""), ("user", "b")]
    assert got == plain_trie({1: both, 2: both, 8: [], 9: []})


def test_empty_and_single(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    one = {-4: [("user", "hello there"), ("assistant", "x " * 100_000)]}
    assert rows_of(prefix_trie(spark.createDataFrame(turns_of(one), SCHEMA))) == plain_trie(one)
