"""Sharding, near duplicates, likelihoods and quality scores."""

from __future__ import annotations

import itertools
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import hidden_markov, jobs, quality_score, sharding, shingle_join
from tests.llm.conftest import prose


def test_shards_are_exact_and_whole(spark, odd_docs, odd_texts, no_docs):
    many = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"))
    for rows, key, n in ((many, ["doc_id"], 1003), (odd_docs, ["doc_id", "text"], len(odd_texts))):
        got = defaultdict(list)
        for r in sharding.shuffle_into_shards(rows, key, 8, block_rows=50).collect():
            got[r["shard"]].append(r["slot"])
        assert sum(map(len, got.values())) == n and max(map(len, got.values())) - min(map(len, got.values())) <= 1
        assert all(sorted(x) == list(range(len(x))) for x in got.values())
    assert sharding.shuffle_into_shards(no_docs, ["doc_id"], 8).count() == 0


def test_documents_without_ids_are_placed_alike_again(spark, scratch):
    docs = spark.range(400).selectExpr("if(id < 200, null, 7L) doc_id", "concat('text ', id) text")
    placed = []
    for files in (1, 5):
        folder = os.path.join(scratch, f"unnamed-{files}")
        docs.repartition(files).write.parquet(os.path.join(folder, "documents.parquet"))
        placed.append(sorted((r.text_crc32, r.size, r.shard, r.slot) for r in jobs.shards(spark, folder).collect()))
    assert placed[0] == placed[1]
    assert sorted((r[2], r[3]) for r in placed[0]) == [(s, i) for s in range(8) for i in range(50)]
    assert {(zlib.crc32(f"text {i}".encode()), len(f"text {i}") + 1) for i in range(400)} == {r[:2] for r in placed[0]}


def test_draws_follow_the_hypergeometric_law(spark):
    drawn = spark.range(40_000).select(sharding.draw_marked(F.lit(6), F.lit(9), F.lit(5), 7, F.col("id")).alias("k"))
    seen = {r.k: r["count"] / 40_000 for r in drawn.groupBy("k").count().collect()}
    for k in range(6):
        assert abs(seen.get(k, 0) - math.comb(6, k) * math.comb(9, 5 - k) / math.comb(15, 5)) < 0.012


def test_similar_texts_against_all_pairs(spark, odd_docs, odd_texts, no_docs, monkeypatch):
    base = prose(7, 200).split()
    near = [(100 + i, " ".join([*base[: 7 * i], f"new{i}", *base[7 * i + 1 :]])) for i in range(25)]
    texts = [*odd_texts, *near]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)

    runs = lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    different = list(dict.fromkeys(t or "" for _, t in texts))
    sets = {t: runs(t.lower().split()) for t in different}
    links, group = Counter(), {t: {t} for t in different}
    for a, b in itertools.combinations(different, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            joined = group[a] | group[b]
            group.update(dict.fromkeys(joined, joined))
    want = Counter()
    for i, text in texts:
        ids = [j for j, t in texts if (t or "") in group[text or ""] and j is not None]
        want[i, min(ids, default=None), links[text or ""], sum((t or "") == (text or "") for _, t in texts) - 1] += 1
    assert max(links.values()) > 20
    for chunk in (1000, 10):  # large buckets are compared in parts
        monkeypatch.setattr(shingle_join, "CHUNK", chunk)
        assert Counter(map(tuple, shingle_join.similar_texts(docs).collect())) == want
    assert shingle_join.similar_texts(no_docs).count() == 0


def test_a_chain_of_links_is_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50)], "a bigint, b bigint")
    got = {r["node"]: r["least"] for r in shingle_join.connected(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 60: 50}


def forward(model, classes):
    state, total = model.start, 0.0
    for c in classes:
        now = state * model.emit[c]
        total += math.log(now.sum())
        state = now / now.sum() @ model.follow
    return total


def test_likelihoods_and_counts_of_long_texts_are_exact():
    chance = np.random.default_rng(0)
    shares = chance.dirichlet(np.ones(12))
    model = hidden_markov.first_model(3, shares)
    sizes = np.array([1, 64, 65, 300, 2])
    classes = chance.integers(0, 12, sizes.sum())
    texts = np.split(classes, np.cumsum(sizes)[:-1])
    parts = hidden_markov.Segments(classes, sizes)
    assert np.allclose(parts.carry(model)[2], [forward(model, t) for t in texts], rtol=1e-5)
    first, *rest = parts.expect(model)
    follow, emit = np.array(rest[:3]), np.array(rest[3:])
    assert np.isclose(first.sum(), 5, rtol=1e-4) and np.isclose(follow.sum(), sizes.sum() - 5, rtol=1e-4)
    assert np.allclose(emit.sum(axis=0), np.bincount(classes, minlength=12), rtol=1e-4)
    better = hidden_markov.Markov(first / first.sum(), follow / follow.sum(axis=1)[:, None], (emit / emit.sum(axis=1)[:, None]).T)
    assert sum(forward(better, t) for t in texts) > sum(forward(model, t) for t in texts)


def test_scores_of_odd_rows(odd_docs, odd_texts, no_docs):
    held_out = F.col("doc_id") == 2
    seen = Counter(w for i, t in odd_texts if i != 2 for w in [*(t or "").encode().lower().split(), None])
    whole = sum(seen.values())
    rows = hidden_markov.score_texts(odd_docs, held_out, rounds=2).collect()
    want = Counter()
    for i, text in odd_texts:
        words = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((seen[w] + 1) / (whole + len(seen) + 1)) for w in words)
        want[i, len(words), sum(seen[w] > 0 for w in words), whole, round(base, 5)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert hidden_markov.score_texts(no_docs, held_out).count() == 0


def test_quality_scores_tell_junk_from_prose(spark, odd_docs, odd_texts, no_docs):
    texts = [(i, prose(i, 60 + i) if i % 3 else " | ".join(prose(i, 60).split()) + " $$$") for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id bigint, good int")
    learn, calibrate = F.col("doc_id") % 5 != 0, F.col("doc_id") % 5 == 4
    scored = quality_score.score_quality(docs, labels, "good", learn, calibrate).filter(~learn).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored]) > 0.95
    rows = quality_score.score_quality(odd_docs, labels, "good", learn, calibrate).collect()
    assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows)
    none = quality_score.score_quality(odd_docs, labels.limit(0), "good", learn, calibrate)
    assert {r.score for r in none.collect()} == {0.5}
    assert quality_score.score_quality(no_docs, labels, "good", learn, calibrate).count() == 0


def test_isotonic_pools_neighbours_out_of_order():
    x, y = quality_score.isotonic(np.array([1.0, 2, 3, 4]), np.ones(4), np.array([0.0, 1, 0, 1]))
    assert x.tolist() == [1, 2.5, 4] and y.tolist() == [0, 0.5, 1]
