"""The prefix trie against one built in plain Python. The chat turns are made up for the test."""

import random
from collections import defaultdict

from leasebook.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, key string, depth int, n_convs string"


def _conversations():
    pick = random.Random(8)
    found = {0: [("user", "hello")] * 40}  # a deep one, over several bands
    for conv_id in range(1, 120):
        start = list(found[pick.choice(list(found))])[:pick.randint(0, 30)]
        found[conv_id] = start + [(pick.choice(["user", "assistant"]), pick.choice(["yes", "no no", "", " well \n then "]))
                                  for _ in range(pick.randint(0, 3))]
    return found


def _plain(found):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in found.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    totals, nodes = {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves = 0 if children[node] else 1
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        totals[node] = leaves + sum(totals[c][0] for c in children[node]), saved + sum(totals[c][1] for c in children[node])
        nodes.add((len(node), min(members[node]), min(members[node[:-1]]) if node else None, len(members[node]),
                   len(children[node]), *totals[node]))
    return nodes


def test_totals_of_all_subtrees(spark):
    found = _conversations()
    rows = [(c, turn, *said, "x", 1, "y") for c, turns in found.items() for turn, said in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids)
    nodes = nodes.collect()
    assert {tuple(node)[1:] for node in nodes} == _plain(found) and len(nodes) == len(_plain(found))
    depths = {node.key: node.depth for node in nodes}
    assert {end.conv_id: depths[end.key] for end in ends.collect()} == {c: len(turns) for c, turns in found.items()}


def test_odd_turns(spark):
    """A null turn number comes first, null texts are empty, repeated rows count, rows without a conversation don't."""
    rows = [(1, None, None, None), (1, 3, "user", "b"), (2, 3, "user", "b"), (2, 1, "", ""), (3, 1, "", ""),
            (3, 1, "", ""), (None, 1, "user", "a")]
    nodes, _ = prefix_trie(spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA))
    said = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("", "")] * 2}
    assert {tuple(node)[1:] for node in nodes.collect()} == _plain(said)


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0
