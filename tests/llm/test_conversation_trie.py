"""The conversation trie against a plain dictionary of all openings."""

import hashlib
import random
from collections import defaultdict

from surveyforge.llm import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: list[tuple[int, list[tuple[str, str]]]]) -> set[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, len(turns)))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    ends = {node: ",".join(str(c) for c, n in sorted(convs) if n == len(node)) for node, convs in members.items()}
    return {(min(m)[0], len(n), min(members[n[:-1]])[0] if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items()}


def test_trie_equals_all_openings(spark):
    # Made-up chat turns: few different ones, so that openings are shared; one long and one very common conversation.
    rnd = random.Random(8)
    turns = [("user", "hi"), ("assistant", "hello 😀"), ("user", ""), ("", "hi"), ("user", "a" * 2000)]
    talks = [(i, [rnd.choice(turns) for _ in range(rnd.randint(0, 5))]) for i in range(300)]
    talks += [(1000 + i, turns[:3]) for i in range(200)] + [(2000, turns * 20), (2001, [*turns * 20, turns[0]])]
    rows = [(conv, [(role or None, text or None) for role, text in own] or None, 7) for conv, own in talks]
    df = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth int").repartition(5)
    got = [tuple(r[c] for c in COLUMNS) for r in conversation_trie.prefix_trie(df).collect()]
    assert len(set(got)) == len(got) and set(got) == plain_trie(talks)
    assert conversation_trie.prefix_trie(df.limit(0)).count() == 0


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (2, 5, None, None)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in conversation_trie.gather_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("", "a"), ("user", ""), ("user", "c")], 2: [("", "")]}
