"""Sequence packing, exact clusters and the conversation trie on small tables made up for the tests."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from streetflow.llm import prefix_trie, sequence_packing, vector_clusters


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(5)
    for top in (60, 700, 4096):
        counts = dict(Counter(rng.randint(1, top) for _ in range(20_000)))
        counts[top] = counts.get(top, 0) + 9_000
        plan, used = sequence_packing.plan_sequences(counts), Counter()
        for n, lengths in plan:
            assert n > 0 and sum(lengths) <= 4096
            for length in lengths:
                used[length] += n
        assert used == counts
        least = -(-sum(k * n for k, n in counts.items()) // 4096)
        # Two pieces of over half a sequence never share one.
        least = max(least, sum(n for k, n in counts.items() if k > 2048))
        assert sum(n for n, _ in plan) <= 1.02 * least + 1
    assert sequence_packing.plan_sequences({}) == []


def test_words_have_the_ids_of_their_text():
    path = sequence_packing.default_tokenizer_path()
    encoder, tokenizer = sequence_packing.WordEncoder(path), Tokenizer.from_file(path)
    # Odd texts made up for the test: case rules, control characters, marks, joined forms.
    texts = ["", "Plain words, again words. (Words)!", "ΟΔΟΣ. İstanbul don't 3.14 'll", "x\x1cy \x1f z", "áb é, ﬁn… ½",
             "<|endoftext|> ok<|startoftext|>x", "日本語 テキスト。 ٣٤", "... ,,, a...b", "mail me@x.org, now", "A" * 5000]
    for _ in range(2):
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == \
               [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_documents(spark):
    tokenizer = Tokenizer.from_file(sequence_packing.default_tokenizer_path())
    texts = ["copy of this"] * 300 + [f"word{i} " * (i * 7 % 900) for i in range(200)] + ["long text " * 9000, "", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(5)
    pieces = sequence_packing.cut_documents(docs, sequence_packing.default_tokenizer_path())
    rows = sequence_packing.pack_pieces(pieces).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for piece, r in enumerate(sorted(by_doc[i], key=lambda r: r["piece"])):
            part = ids[at:at + 4096]
            assert (r["piece"], r["start"], r["length"]) == (piece, at, len(part))
            assert r["ids_crc32"] == zlib.crc32(np.array(part, dtype="<u4").tobytes())
            at += len(part)
        assert at == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(by_sequence) <= 1.02 * sum(r["length"] for r in rows) / 4096 + 2
    assert sequence_packing.pack_pieces(pieces.limit(0)).count() == 0


def brute_clusters(points, ids, k, rounds, seed):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    centroids = [list(map(int, points[i])) for i in order[:k]]
    for r in range(rounds + 1):
        far = [[sum((int(x) - c) ** 2 for x, c in zip(p, centre)) for centre in centroids] for p in points]
        nearest = [f.index(min(f)) for f in far]
        if r < rounds:
            for c in range(len(centroids)):
                own = [p for p, n in zip(points, nearest) if n == c]
                if own:
                    centroids[c] = [int(sum(int(p[d]) for p in own)) // len(own) for d in range(len(own[0]))]
    return {i: (n, f[n]) for i, n, f in zip(ids, nearest, far)}, centroids


@pytest.mark.parametrize("spread", [1.0, 1e7])
def test_clusters_equal_full_comparison(spark, spread):
    rng = np.random.default_rng(2)
    points = np.round(np.concatenate([rng.normal(c, 0.4, (60, 4)) for c in range(4)]), 1)
    points[20:80] = points[20]
    rows = [(i, (v * spread).tolist(), 0) for i, v in enumerate(points)]
    odd = [(900, None, 0), (901, [1.0], 0), (902, [1.0, None, 0.0, 0.0], 0), (903, [float("inf")] * 4, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(3)
    found = vector_clusters.cluster_vectors(table, k=5, rounds=6, scale=8, dims=4)
    expected, centroids = brute_clusters(np.floor(points * spread * 8).astype(np.int64), range(240), 5, 6, 3)
    assert found.centroids == centroids
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found.rows.collect()} == expected
    assert found.compared[0] == 240 and sum(found.compared) < 7 * 240
    assert vector_clusters.cluster_vectors(table.limit(0), dims=4).rows.count() == 0


@pytest.mark.parametrize("burst", [4, 10_000])
def test_trie_equals_one_built_turn_by_turn(spark, burst):
    rng = random.Random(7)
    said = {}
    for c in range(120):
        base = said.get(rng.randrange(c), []) if c and rng.random() < 0.8 else []
        said[c] = base[:rng.randint(0, 6)] + [("user", rng.choice("abé")) for _ in range(rng.randint(0, 4))]
    said[200] = [("user", "a")] * 3000
    rows = [(c, t, role, text, 0) for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    trie = prefix_trie.build_trie(table, ids, burst_turns=burst)
    members = defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(node[:-1] for node in members if node)
    saved = Counter()
    leaves = Counter()
    for node, of in members.items():
        if len(node) < 50 or children[node] == 0:
            for d in range(min(len(node), 50) + 1):
                leaves[node[:d]] += children[node] == 0
                saved[node[:d]] += (len(of) - 1) * len(node[-1][1].encode()) if node else 0
    found = {(r["conv_id"], r["depth"]): r for r in trie.nodes.collect()}
    assert len(found) == len(members)
    for node, of in members.items():
        r = found[min(of), len(node)]
        assert (r["n_convs"], r["n_children"]) == (len(of), children[node])
        assert r["parent_conv_id"] == (min(members[node[:-1]]) if node else None)
        if len(node) < 50:
            assert (r["n_leaves"], r["saved_bytes"]) == (leaves[node], saved[node])
    ends = {r["conv_id"]: r["ending"] for r in trie.ends.collect()}
    assert {c: (e, len(said[c])) for c, e in ends.items()} == {c: (min(d for d in said if said[d] == said[c]), len(said[c])) for c in said}
    assert prefix_trie.build_trie(table.limit(0)).nodes.count() == 0
