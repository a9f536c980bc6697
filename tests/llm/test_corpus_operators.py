"""Each corpus operator against a brute-force version, a round trip or held-out accuracy.

All texts here are made up for the tests, odd rows included.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crumbline.llm import (fingerprints, language, line_dedup, mixing, near_copies, neighbours, passages, pieces,
                           sharding, toxicity)
from crumbline.llm.components import connected_components
from crumbline.llm.hashing import text_chunks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, row string"


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Long and short texts, exact and near copies, shared passages, blanks, nothing and null."""
    rng = random.Random(1)
    base, passage = prose(rng, 120), prose(rng, 45)
    out: dict[int, str | None] = {1: base, 2: base, 3: None, 4: "", 5: " \n\t ", 6: "one two", 7: "ONE two", 8: "one two"}
    for i in range(10, 40):
        words = base.split()
        for _ in range(i % 7):
            words[rng.randrange(len(words))] = "changed"
        out[i] = " ".join(words)
    for i in range(40, 60):
        out[i] = f"{prose(rng, rng.randint(0, 60))} {passage}\n{prose(rng, 30)}"
    out[60] = prose(rng, 30_000)
    out[61] = "same " * 500
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names clash with the operators' own."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 9 == 0 else f"s{i % 4}", 1, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_passages_match_a_plain_scan(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(window)
        left = b" ".join(w for w, g in zip(words, gone) if not g)
        want[i] = (len(words), sum(gone), hashlib.sha256(left).hexdigest())
    left = passages.remove_seen_passages(docs).withColumn("kept_sha256", passages.words_digest(F.col("kept"))).persist()
    assert {i: (r.n_words, r.n_removed, r.kept_sha256) for i, r in by_id(left).items()} == want
    assert all(r.kept == texts[i] for i, r in by_id(left).items() if not r.n_removed)


def test_text_around_a_removed_passage_keeps_its_lines():
    gone = np.array([False, True, True, False, False])
    assert passages.without(b" one\ntwo three\n\nfour\tfive\n", gone) == b" one\nfour\tfive\n"


def test_near_copies_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if all(parent[parent[i]] == parent[i] for i in sets):
            break
    got = {i: (r.n_shingles, r.component_id) for i, r in by_id(near_copies.near_copy_groups(docs)).items()}
    assert got == {i: (len(sets[i]), parent[i]) for i in sets}


def test_one_near_copy_of_each_group_stays(docs):
    kept = {r.doc_id for r in near_copies.drop_near_copies(docs).select("doc_id").collect()}
    assert 1 in kept and 2 not in kept and 7 not in kept and {3, 4, 5, 6, 8} <= kept


@pytest.fixture(scope="module")
def repeated(spark):
    """Ids that occur on several rows, with equal and with different texts; the parts of the texts."""
    rng = random.Random(9)
    a, b, c, d = (prose(rng, n) for n in (40, 100, 60, 30))
    rows = [(1, a), (2, f"{d} {b}"), (2, c), (3, c), (4, d), (4, d), (5, b), (5, "few words"), (6, None), (6, None), (None, a)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3), (a, b, c, d)


def test_passages_of_rows_that_share_an_id(repeated):
    docs, (a, b, c, d) = repeated
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept or "") for r in passages.remove_seen_passages(docs).collect())
    assert got == sorted([(1, 40, 0, a), (2, 130, 0, f"{d} {b}"), (2, 60, 0, c), (3, 60, 60, ""), (4, 30, 30, ""), (4, 30, 30, ""),
                          (5, 100, 100, ""), (5, 2, 0, "few words"), (6, 0, 0, ""), (6, 0, 0, "")])


def test_near_copies_of_rows_that_share_an_id(repeated):
    docs, (a, b, c, d) = repeated
    got = sorted(tuple(r) for r in near_copies.near_copy_groups(docs).collect())
    assert got == sorted([(1, 36, 1), (2, 126, 2), (2, 56, 2), (3, 56, 2), (4, 26, 4), (4, 26, 4), (5, 96, 2), (5, 1, 5), (6, 0, 6), (6, 0, 6)])
    kept = [tuple(r) for r in near_copies.drop_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, a), (2, f"{d} {b}"), (2, c), (4, d), (5, "few words"), (6, None), (6, None), (None, a)], key=str)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


def test_lines_of_many_sites_stay_only_where_they_came_first(spark):
    rows = [(i, f"own line {i}\n\n shared by all \nshared by {i % 3}", f"site{i % 12}") for i in range(36)]
    rows += [(99, None, "site1"), (100, "", None), (None, "shared by all", "site2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_widespread_lines(docs, min_sites=10).collect()}
    assert got[0] == rows[0][1] and got[99] is None and got[100] == "" and got[None] == "shared by all"
    assert all(got[i] == f"own line {i}\n\nshared by {i % 3}" for i in range(1, 36))


def test_a_text_copied_on_many_sites_leaves_one_document(spark):
    text = f"{prose(random.Random(6), 30)}\n\n{prose(random.Random(7), 30)}"
    rows = [(i, text, f"site{i}") for i in range(14)] + [(20, "", "site1"), (21, None, "site2"), (22, f"{text}\nown line", "site3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.distinct_documents(spark, corpus_pipeline.own_lines(spark, docs, ""), "")
    assert {r.doc_id: r.text for r in left.collect()} == {0: text, 20: "", 21: None, 22: "\nown line"}


def test_line_spread_near_the_threshold_is_exact(spark):
    rows = [(n * 1000 + s, f"line {n}", f"site{s}") for n in range(60, 141) for s in range(n)]
    lines = line_dedup.document_lines(spark.createDataFrame(rows, "d long, t string, s string"), "d", "t", "s")
    assert line_dedup.widespread_lines(lines, min_sites=100).count() == 41


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 12, ("aeioumn", "krstzpx")[i % 2]), ("aa", "kk")[i % 2]) for i in range(300)]
    odd = [(900, None, "aa"), (901, "12 !?", "aa"), (902, "", None), (903, "a" * 200_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = by_id(language.identify_languages(docs, docs.where("doc_id < 150")))
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[150:]]) > 0.98
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    kept = by_id(language.keep_known_languages(docs))
    assert 900 not in kept and 901 not in kept and kept[903].lang == "aa"


def test_texts_in_a_language_never_learned_go(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 60, ("aeioumn", "krstzpx")[i % 2]), ("aa", "kk")[i % 2]) for i in range(200)]
    foreign = [(i, prose(rng, 60, "bdfghjlw"), None) for i in range(500, 520)]
    mixed = [(600, f"{prose(rng, 60, 'aeioumn')} {prose(rng, 12, 'bdfghjlw')}", None)]
    docs = spark.createDataFrame(rows + foreign + mixed, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in language.keep_known_languages(docs).collect()} == {**{i: l for i, _, l in rows}, 600: "aa"}


def test_code_lengths_do_not_depend_on_neighbours():
    model = language.LanguageModel.train({"a": [b"banana bandana"], "b": [b"kiwi kayak"]})
    alone, _ = model.code_lengths([b"ana kay"])
    beside, _ = model.code_lengths([b"zzz", b"ana kay", b"xx"])
    assert np.allclose(alone[0], beside[1])


def test_coding_a_large_batch_takes_little_memory():
    rng = random.Random(4)
    model = language.LanguageModel.train({"a": [prose(rng, 500).encode()], "b": [prose(rng, 500, "mnopqrst").encode()]})
    batch = pa.RecordBatch.from_pydict({"text": [prose(rng, 400) for _ in range(1500)]})
    tracemalloc.start()
    try:
        coded = sum(len(model.code_lengths(chunk)[0]) for _, chunk in text_chunks([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert coded == 1500 and peak < 40_000_000


def test_mix_meets_the_repeat_limit_and_loses_nothing(spark):
    rows = [(i, "w " * (1 + i % 5), "big" if i < 900 else "small" if i < 990 else None) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = mixing.mix_sources(docs, max_repeats=3.0, blocks=4).select("row.*", "turn", "block").toPandas()
    assert set(uses.doc_id) == set(range(1000))
    tokens = uses.text.str.count("w").groupby(uses.source.fillna("none")).sum()
    natural = {"big": 2700, "small": 270, "none": 30}
    assert tokens["big"] == 2700 and abs(tokens["none"] / natural["none"] - 3) < 0.2
    assert 1 < tokens["small"] / natural["small"] < 3 and set(uses.block) == {0, 1, 2, 3}


def test_mixing_exponent_meets_the_entropy(spark):
    tokens = [900, 90, 10]
    found = mixing.mixing_exponent(spark.createDataFrame([(t,) for t in tokens], "tokens long"), entropy=0.8)
    p = np.array(tokens) ** found / sum(t ** found for t in tokens)
    assert math.isclose(-(p * np.log(p)).sum(), 0.8, abs_tol=1e-4)


def test_shards_are_even_gapless_and_keep_copies_together(docs, spark):
    rng = random.Random(3)
    many = spark.createDataFrame([(i, prose(rng, 20 + i % 30)) for i in range(3000)] + [(9000 + i, "copy") for i in range(50)]
                                 + [(9100, None), (9101, "")], "doc_id long, text string")
    rows = sharding.assign_shards(many, 8).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert loads.max() / loads.min() < 1.01 and rows[rows.doc_id.between(9000, 9049)].shard.nunique() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    assert {r.doc_id: r.text for r in sharding.assign_shards(docs, 4).collect()} == {r.doc_id: r.text for r in docs.collect()}
    assert sharding.assign_shards(docs, 4).columns == [*docs.columns, "size", "text_crc32", "shard", "slot"]
    assert sharding.least_loaded([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_fingerprints_follow_edits(docs, texts):
    got, order = by_id(fingerprints.compare_with_edits(docs)), sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        own, other = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    added = fingerprints.add_fingerprints(docs)
    assert added.columns == [*docs.columns, "fingerprint"]
    assert {i: (r.text, r.fingerprint) for i, r in by_id(added).items()} == {i: (texts[i], got[i].fingerprint) for i in texts}
    assert got[1].fingerprint == got[2].fingerprint and got[1].near_next == 1
    assert 0.4 < got[60].near_edited < 0.6 and got[60].near_next < 0.05


def test_neighbours_are_exact_with_factor_one(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 8)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:400] = vectors[100]  # a third of the rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [None] + [1.0] * 7), (2003, [float("nan")] * 8), (2004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=7, shard_rows=300, block_rows=20).toPandas()
    for q in range(0, 900, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:7]
        assert got[got.query_id == q].sort_values("rank").vec_id.tolist() == want
    assert got.query_id.max() < 900


def test_toxic_words_are_learned_from_positives_and_unlabelled(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 60) + (" nastyword" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows + [(5000, None, 0), (5001, "", 0)], "doc_id long, text string, toxic int")
    got = by_id(toxicity.score_toxicity(docs, docs.where("doc_id < 1000"), docs.where("doc_id < 1000").select("doc_id", "toxic")))
    assert np.mean([(got[i].score >= 0.5) == bool(y) for i, _, y in rows[1000:]]) > 0.95
    assert 0 <= got[5000].score <= 1 and got[5000].score == got[5001].score


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_sampled_pieces_decode_to_the_text_and_repeat(docs, texts):
    model = pieces.model_file()
    first = pieces.encode_sampled(docs, model).persist()
    assert {i: r.text for i, r in by_id(pieces.decode_pieces(first, model)).items()} == texts
    again = by_id(pieces.encode_sampled(docs.repartition(2), model))
    assert {i: r.pieces for i, r in by_id(first).items()} == {i: r.pieces for i, r in again.items()}
    assert by_id(first)[1].pieces != by_id(first)[2].pieces  # equal texts under other keys are sampled anew


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_pieces_are_drawn_by_their_probability():
    vocabulary = pieces.Vocabulary.load(pieces.model_file(), sharpness=0.5)
    ids, first = pieces.sample_pieces([b"then"] * 20_000, np.arange(20_000, dtype=np.uint64), vocabulary)
    names = [vocabulary.pieces[i] for i in ids]
    drawn = [tuple(names[a:b]) for a, b in zip(first[:-1], first[1:])]
    known = {p: vocabulary.log_p[i] for i, p in enumerate(vocabulary.pieces) if i > 258 and p}

    def ways(rest: bytes) -> list[tuple[bytes, ...]]:
        return [()] if not rest else [(rest[:n], *w) for n in range(1, len(rest) + 1) if rest[:n] in known for w in ways(rest[n:])]

    weights = {w: math.exp(sum(known[p] for p in w)) for w in ways(b" then")}
    for way, weight in weights.items():
        assert abs(drawn.count(way) / 20_000 - weight / sum(weights.values())) < 0.015


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where(F.lit(False))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        line_dedup.drop_widespread_lines(none), language.identify_languages(none, none), language.keep_known_languages(none),
        mixing.mix_sources(none, max_repeats=2.0), sharding.assign_shards(none, 4), fingerprints.compare_with_edits(none),
        passages.remove_seen_passages(none), near_copies.near_copy_groups(none), neighbours.nearest(vectors, vectors),
        toxicity.score_toxicity(none, none, none.select("doc_id", F.lit(1).alias("toxic")))]
    assert [r.count() for r in results] == [0] * len(results)


def test_texts_that_share_exactly_three_quarters_of_very_many_ngrams_link(spark):
    """750,009 of 1,000,012 n-grams: 32-bit floats would round the product below the limit."""
    common, first, second = 750_009, 875_010, 875_011
    a = np.arange(1, first + 1, dtype=np.uint64)
    b = np.arange(first - common + 1, first - common + 1 + second, dtype=np.uint64)
    one_less = b + np.uint64(1)
    schema = "gathering long, doc long, n long, hashes binary"
    rows = [(1, 1, len(a), a.tobytes()), (1, 2, len(b), b.tobytes()), (2, 3, len(a), a.tobytes()), (2, 4, len(b), one_less.tobytes())]
    links = near_copies.links_within(spark.createDataFrame(rows, schema), 75).collect()
    assert {(r.a, r.b) for r in links if r.a != r.b} == {(1, 2)}


def test_pairs_are_counted_by_fragment_up_to_the_exact_limit(spark):
    """Of a million n-grams, one set shares exactly 75 %, another one n-gram less."""
    step = np.uint64(2 ** 64 // 1_100_000)
    grams = np.arange(1_000_000, dtype=np.uint64) * step
    whole, at_limit, below = grams, grams[:750_000], grams[:749_999]
    rows = [(i, len(x), bytearray(x.tobytes())) for i, x in enumerate((whole, at_limit, below))]
    sets = spark.createDataFrame(rows, "doc long, n long, hashes binary")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert sorted(tuple(r) for r in near_copies.near_pairs(pairs, sets, 75, len(whole)).collect()) == [(0, 1), (1, 2)]
