"""Byte-pair encoding against tiktoken, importance resampling and the manifest against plain Python.

All texts and merge tables here are made up for the tests, odd rows included.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from crumbline.llm import byte_pairs, manifest, resampling

SCHEMA = "doc_id long, text string, lang string, weight string, tokens string, tree string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, blanks, copies and a very long word; other columns clash with the operators' own."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "It's  ÄÖ one-two 123\t漢字 🙂\x1c!", "word " * 30, "a" * 3000, "é" * 700]
    texts += [" ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    rows = [(i, t, None if i % 3 == 0 else f"l{i % 7 % 2}", "w", "t", None) for i, t in enumerate(texts)]
    rows += [(5, "a" * 3000, "l1", "w", "t", None), (None, texts[20], None, "w", "t", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def vocabulary():
    """A small merge table: all bytes, then frequent-looking strings built from two earlier tokens."""
    rng = random.Random(2)
    tokens = [bytes([b]) for b in range(256)]
    common = [b"a", b"b", b"c", b"d", b"e", b" ", "é".encode()[:1], "é".encode()[1:]]
    while len(tokens) < 700:
        token = rng.choice(common) + rng.choice(common)
        if token not in tokens and len(token) < 9:
            tokens.append(token)
            common.append(token)
    return byte_pairs.BytePairs.build({t: i for i, t in enumerate(tokens)})


def test_tokens_are_those_of_tiktoken_and_decode_to_the_text(docs, vocabulary):
    other = tiktoken.Encoding("small", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rows = byte_pairs.decode_bytes(byte_pairs.encode_bytes(docs, vocabulary), vocabulary).collect()
    assert len(rows) == docs.count() and rows[0].asDict().keys() == {*docs.columns, "bytes"}
    for r in rows:
        assert r.tokens == (None if r.text is None else other.encode_ordinary(r.text))
        assert r.bytes == (None if r.text is None else r.text.encode())


def test_long_and_short_pieces_merge_alike(vocabulary):
    rng = random.Random(3)
    pieces = ["".join(rng.choices("abcdeé", k=rng.randint(2, 40))).encode() for _ in range(300)]
    want = [[vocabulary.ranks[p]] if p in vocabulary.ranks else byte_pairs.merge_long(p, vocabulary.ranks) for p in pieces]
    assert vocabulary.encode_pieces(pieces).to_pylist() == want


def test_tables_without_rows_stay_empty(docs, vocabulary):
    none = docs.where("doc_id < 0")
    assert byte_pairs.decode_bytes(byte_pairs.encode_bytes(none, vocabulary), vocabulary).count() == 0
    assert resampling.resample(none, docs, 0.5).count() == 0
    assert manifest.manifest(none, ["text"]).count() == 0


def plain_scores(docs: list, target: list, seed: int, least: int, share: float) -> dict:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    def found(text):
        return [zlib.crc32(w.encode()) % 1000
                for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))]
    source, wanted = Counter(b for _, t in docs for b in found(t)), Counter(b for t in target for b in found(t))
    s_all, t_all, scored = sum(source.values()), sum(wanted.values()), []
    for i, text in docs:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 1000) / ((source[b] + 1) * (t_all + 1000))))
                 for b in found(text)]
        u = (int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gains) // len(gains) if gains else 0
        scored.append((i, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    order = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(order[:int(share * len(order))])}
    return sorted([(*r, ranks.get(id(r))) for r in scored], key=str)


@pytest.mark.parametrize("share", [0.25, 1.0])
def test_draw_matches_plain_scores_and_order(docs, share):
    target = docs.where("doc_id % 10 = 7")
    got = resampling.resample(docs, target, share, buckets=1000, least_words=5, seed=3, drawn_only=False)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    want = plain_scores([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()], 3, 5, share)
    assert sorted(map(tuple, got.select(*columns).collect()), key=str) == want
    drawn = resampling.resample(docs, target, share, buckets=1000, least_words=5, seed=3)
    assert sorted(map(tuple, drawn.select(*columns).collect()), key=str) == [r for r in want if r[4]]
    assert {*docs.columns} < {*drawn.columns}


def test_checksums_of_short_and_long_ranges():
    data = np.arange(500, dtype=np.uint16).astype(np.uint8)
    starts, ends = np.array([0, 5, 7, 100, 3]), np.array([1, 5, 71, 400, 9])
    assert resampling.checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout,levels", [(3, 2), (8, 4)])
def test_manifest_matches_a_plain_tree_and_its_proofs_hold(docs, fanout, levels):
    """Blocks of 9 nodes take several storeys, blocks of 4,096 a single one."""
    groups = defaultdict(list)
    for r in docs.collect():
        values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.text, r.lang)]
        groups[r.lang].append((-1 if r.doc_id is None else r.doc_id, digest("".join(values))))
    names = sorted(groups, key=lambda g: (g is not None, g))
    subroots = {g: root_of([leaf for _, leaf in sorted(groups[g])], fanout) for g in names}
    root = root_of([subroots[g] for g in names], fanout)
    made = manifest.manifest(docs, ["doc_id", "text", "lang"], keep=["lang", "tree"], fanout=fanout, levels=levels)
    rows = made.withColumns({"folded": manifest.folded_root(F.col("leaf"), F.col("proof")),
                             "changed": manifest.folded_root(F.sha2("leaf", 256), F.col("proof"))}).collect()
    assert sorted((r.lang or "", r.leaf) for r in rows) == sorted((g or "", leaf) for g in groups for _, leaf in groups[g])
    assert all(r.subroot == subroots[r.lang] and r.root == r.folded == root != r.changed for r in rows)
