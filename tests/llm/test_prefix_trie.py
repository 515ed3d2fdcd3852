"""The prefix trie against plain dictionaries, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

from spanline.llm import prefix_trie
from spanline.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, depth string, bytes string, low string"


def plain_nodes(conversations):
    members, out = defaultdict(list), {}
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += children[node] == 0
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        if node:
            for total, own in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                total[node[:-1]] += own
        ends = ",".join(str(name) for name in sorted(members[node]) if len(conversations[name]) == len(node))
        out[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), children[node],
                                              leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return out


def test_nodes(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "END_BITS", 3)  # several blocks of ids at one node
    draw = random.Random(2)
    conversations = {name: [(draw.choice(["user", "bot"]), draw.choice(["", "é", "yes", "no, thanks"])) for _ in range(draw.randint(0, 4))]
                     for name in range(-9, 150)}
    conversations |= {name: [("user", "the same"), ("bot", "answer")] for name in range(1000, 1060)}
    conversations[7] = [("user", f"turn {k % 3}") for k in range(900)]
    rows = [(name, k or None, role or None, text or None, "d", "b", "l") for name, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    rows.append((None, 1, "user", "nobody's", "d", "b", "l"))
    found = prefix_nodes(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(name,) for name in conversations], "conv_id long")).collect()
    assert {(row[0], row[1]): tuple(row)[2:] for row in found} == plain_nodes(conversations)
    assert len(found) == len(plain_nodes(conversations))


def test_repeated_rows_are_turns(spark):
    rows = [(1, 1, "user", "hi", "", "", "")] * 2 + [(2, 1, "user", "hi", "", "", "")]
    found = {(row.conv_id, row.depth): row.n_convs for row in prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1}


def test_no_rows(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
