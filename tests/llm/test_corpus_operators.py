"""Operators that compare documents, against brute force on small rows."""

import gzip
import hashlib
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from custodylink.llm import shards, simhash, simple8b, toxicity
from custodylink.operators.components import component_roots


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    count = max(1, len(words) - 2) if words else 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(count)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(nodes, linked):
    root = {node: node for node in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {node: find(node) for node in nodes}


def test_every_close_fingerprint_is_found(spark):
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in pick.sample(range(64), k)) for c in centres for k in (0, 1, 2, 3, 4) for _ in range(6)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for distance in (1, 3, 5):
        got = {frozenset((signed[r.a], signed[r.b])) for r in simhash.similar_fingerprints(table, distance).collect()}
        assert got == {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= distance}


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299), (299, 300)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 160)}, 300: 299}


def brute_targets(sizes):
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, fixed = sum(sizes.values()), {}
    while True:
        left = total - sum(fixed.values())
        share = {s: left * w / sum(weights[o] for o in sizes if o not in fixed) for s, w in weights.items() if s not in fixed}
        over = {s: 3 * sizes[s] for s, target in share.items() if target > 3 * sizes[s]}
        if not over:
            return {**fixed, **share}
        fixed.update(over)


def test_shards_keep_large_groups_and_pairs_together(spark):
    """A third of all rows, two groups of thousands and pairs; then nothing but pairs."""
    row = F.col("id")
    mixed = F.when(row < 30_000, -1).when(row < 32_000, -2).when(row < 34_000, -3).when(row < 60_000, F.floor(row / 2))
    for count, link, largest in ((90_000, mixed, 14), (8_000, F.floor(row / 2), 1)):
        dealt = shards.balanced_shards(spark.range(count).select(row.alias("doc_id"), link.cast("long").alias("link"))).cache()
        loads = dealt.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot"), F.max("slot"), F.countDistinct("slot")).collect()
        assert sorted(map(tuple, loads)) == [(shard, count // 40, 0, count // 40 - 1, count // 40) for shard in range(40)]
        spread = {r.link: r.n for r in dealt.where("link is not null").groupBy("link").agg(F.countDistinct("shard").alias("n")).collect()}
        assert spread.pop(-1, 1) == largest
        assert set(spread.values()) == {1}


def test_exception_phrases_do_not_count():
    automaton = toxicity._automaton(((" trash ", 8.0), (" tras", 7.0)), toxicity.EXCEPTIONS)
    assert toxicity.toxicity("you are tr4sh", automaton) > 0.7
    assert toxicity.toxicity("put it in the trash can", automaton) < 0.1


def test_every_lookalike_reads_as_its_letter():
    pairs = "0o 1i 3e 4a 5s 7t @a $s аa еe оo рp сc уy хx іi јj ѕs ԁd αa εe ιi κk νv οo ρp τt υu χx".split()
    assert {pair[0]: pair[1] for pair in pairs} == toxicity.LOOKALIKES
    assert toxicity.fold("СОСО соса\u200b 5ҮЅ") == ["coco", "coca", "sүs"]


def test_scores_match_a_search_at_every_place():
    """Made-up words and exceptions that overlap, against one test of every pattern at every place."""
    pick = random.Random(9)
    lexicon, exceptions = ((" ab ", 2.0), (" abb", 1.5), (" ba ", 3.0), (" b ", 0.5)), ("ab ba", "ba b ab", "b b")
    automaton = toxicity._automaton(lexicon, exceptions)
    for _ in range(500):
        line = f" {' '.join(pick.choices(['ab', 'ba', 'b', 'abba', 'a'], k=pick.randrange(12)))} "
        covered = {i for phrase in exceptions for at in range(len(line)) if line.startswith(f" {phrase} ", at) for i in range(at, at + len(phrase) + 1)}
        total = sum(max([w for term, w in lexicon if line.startswith(term, at)], default=0) for at in range(len(line)) if at not in covered)
        want = 1 / (1 + np.exp(5 - 2 * total / np.log10(10 + len(line.split()))))
        assert abs(toxicity.toxicity(line, automaton) - want) < 1e-9


def test_simple8b_round_trip():
    pick = np.random.default_rng(1)
    for turn in range(60):
        lengths = pick.integers(1, 9000, pick.integers(1, 5))
        wide = pick.integers(0, 1 << 63, lengths.sum(), dtype=np.uint64) * np.uint64(2)
        values = wide >> pick.integers(0 if turn % 2 else 48, 64, lengths.sum()).astype(np.uint64)
        ends = simple8b.block_ends(lengths)
        words, first, escaped = simple8b.pack(values, ends)
        assert (simple8b.unpack(words, escaped) == values).all()
        # Decoding can start at any block.
        block = pick.integers(len(ends))
        skipped = (words[:first[block]] >> np.uint64(60) == 0).sum()
        assert (simple8b.unpack(words[first[block]:], escaped[skipped:]) == values[ends[block - 1] if block else 0:]).all()
