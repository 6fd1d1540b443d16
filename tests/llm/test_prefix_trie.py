"""Shared prefixes of made-up conversations, against a plain listing of all prefixes."""

import hashlib
import random
from collections import defaultdict

from stagedoor.llm.prefix_trie import DoubleArrayTrie, shared_prefixes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, key string, depth long"


def every_prefix(convs):
    members, ends, longer = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in convs:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                longer[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[p] for p in longer[prefix]) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        saved[prefix] = own + sum(saved[p] for p in longer[prefix])
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(ids), len(p), min(members[p[:-1]]) if p else -1, len(ids), len(longer[p]), leaves[p], saved[p],
                   digest(ends[p])) for p, ids in members.items())


def made_up_conversations():
    """Branching chats of few different turns, one start in half of them, and many equal ones."""
    draw = random.Random(4)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "hi", "was ist 1€?", "ok ok", "a" * 50]))
    start = (("user", "hello"), ("assistant", "hello yourself"))
    found = [(i, (start if i % 2 else ()) + tuple(turn() for _ in range(draw.randint(0, 5)))) for i in range(300)]
    found += [(1000 + i, start) for i in range(200)] + [(7, (turn(),) * 60), (7, ()), (-5, start + (turn(),))]
    return sorted(set(found))


def test_every_shared_prefix_is_counted_whatever_the_shards(spark):
    convs = made_up_conversations()
    rows = [(conv_id, [(role or None, text or None) for role, text in turns], "mine", 3) for conv_id, turns in convs]
    rows += [rows[5], rows[5], (None, [("user", "no id")], None, None), (5000, None, None, None)]
    expected = every_prefix([*convs, (5000, ())])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for per_shard in (50_000, 9):
        found = shared_prefixes(docs, per_shard).collect()
        assert sorted(tuple(-1 if value is None else value for value in row) for row in found) == expected


def test_an_empty_table_gives_no_rows(spark):
    assert shared_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_double_array_holds_exactly_its_paths():
    draw = random.Random(8)
    paths = sorted([draw.randrange(40) for _ in range(draw.randint(0, 6))] for _ in range(400))
    trie = DoubleArrayTrie(paths)
    prefixes = {tuple(path[:depth]) for path in paths for depth in range(len(path) + 1)}
    assert len(trie.states) == len(set(trie.states)) == len(prefixes)
    assert len({list(trie.walk(list(prefix)))[-1] for prefix in prefixes}) == len(prefixes)
    for _ in range(300):
        other = [draw.randrange(41) for _ in range(3)]
        try:
            list(trie.walk(other))
            assert tuple(other) in prefixes
        except KeyError:
            assert tuple(other) not in prefixes
