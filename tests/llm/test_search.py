"""Ranked search, equal texts and spelling variants, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import exact_copies, jobs, lexical_search, spelling
from tests.llm.conftest import SCHEMA, prose


def ranked(texts, items, k=10):
    """Scores every document for every item."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [(i, Counter(terms(t))) for i, t in texts]
    docs = [(i, c) for i, c in docs if c]
    having = Counter(t for _, c in docs for t in c)
    total = sum(sum(c.values()) for _, c in docs)
    out = []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 25 + 75 * sum(c.values()) * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * having[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        out += [(item, rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_ranking_equals_scoring_everything(spark, odd_docs, odd_texts, no_docs):
    items = [(1, prose(2, 20)), (2, "a b c, a"), (3, None), (4, "?"), (5, "É TER sun"), (None, "ka lo mi"), (7, prose(1, 400)), (8, "nowhere9")]
    asked = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    want = ranked(odd_texts, items)
    for block_chars in (2_000_000, 300):
        got = lexical_search.rank_documents(odd_docs, asked, block_chars=block_chars)
        assert sorted((tuple(r) for r in got.collect()), key=str) == want
    assert lexical_search.rank_documents(no_docs, asked).count() == 0
    assert lexical_search.rank_documents(odd_docs, asked.limit(0)).count() == 0


def test_ranking_with_many_ties_and_narrow_sketches(monkeypatch):
    chance = random.Random(5)
    texts = [(i, " ".join(chance.choices(["x", "y", "z", *map(str, range(60))], k=chance.randint(1, 30)))) for i in range(3000)]
    items = [(i, " ".join(chance.choices(["x", "y", *map(str, range(60))], k=5))) for i in range(20)]
    monkeypatch.setattr(lexical_search, "WIDTH", 16)
    queries = lexical_search.Queries([t for _, t in items])
    sizes, pairs, _ = queries.counted([t for _, t in texts])
    having = Counter((pairs % queries.n).tolist())
    weights = np.array([lexical_search.weight(len(texts), having[c]) for c in range(queries.n)])
    best = [lexical_search.Best(10) for _ in items]
    for a in range(0, 3000, 700):
        part = texts[a : a + 700]
        lexical_search.search_slice(queries, weights, best, np.array([i for i, _ in part]), [t for _, t in part], len(texts), int(sizes.sum()))
    got = [(i, rank, int(d), int(s)) for (i, _), b in zip(items, best) for rank, (d, s) in enumerate(zip(b.ids, b.scores), 1)]
    assert sorted(got, key=str) == ranked(texts, items)


def copies(texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    largest = lambda ids: max((i for i in ids if i is not None), default=None)
    return Counter((i, largest(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts)


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.substring(text, 1, 1).cast("binary")])
def test_equal_texts(spark, scratch, odd_docs, odd_texts, digest):
    """Also with a digest that many different texts share."""
    folder = f"{scratch}/equal-{id(digest)}"
    odd_docs.write.parquet(folder)
    rows = exact_copies.exact_copies(spark, folder, digest=digest).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in rows) == Counter(x[:3] for x in copies(odd_texts).elements())
    assert sum(r.kept for r in rows) == len({t or "" for _, t in odd_texts})
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_equal_texts_of_files_that_arrive_later(spark, scratch, no_docs):
    folder, state = f"{scratch}/arriving", f"{scratch}/arriving-state"
    no_docs.write.parquet(folder)
    assert exact_copies.exact_copies(spark, folder, state).count() == 0
    for texts in ([(1, "a"), (2, "b")], [(3, "a"), (4, "c"), (None, "c")]):
        spark.createDataFrame([(i, t, "en", "s", 1, "x", "y", 1) for i, t in texts], SCHEMA).write.mode("append").parquet(folder)
        got = exact_copies.exact_copies(spark, folder, state).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {(1, 3, 2, False), (3, 3, 2, True), (2, 2, 1, True), (4, 4, 2, True), (None, 4, 2, False)}


def test_equal_documents_of_a_folder(spark, scratch, odd_docs, odd_texts):
    """The documents are one file here."""
    os.makedirs(f"{scratch}/equal")
    odd_docs.toPandas().to_parquet(f"{scratch}/equal/documents.parquet")
    rows = jobs.equal_documents(spark, f"{scratch}/equal/").collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == copies(odd_texts)


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts):
    out = {}
    for w, n in counts.items():
        others = [(-counts[x], x) for x in counts if near(w, x)]
        best = min(others, default=None)
        out[w] = (best[1] if best and -best[0] >= 2 * n else None, n, len(others), -best[0] if best and -best[0] >= 2 * n else None)
    root = lambda w: w if out[w][0] is None else root(out[w][0])
    return {(w, form, root(w), n, n_near, form_n) for w, (form, n, n_near, form_n) in out.items()}


def test_spelling_variants_equal_comparing_all_words(spark):
    chance = random.Random(3)
    words = {"".join(chance.choices("abé", k=chance.randint(1, 6))): chance.choice([1, 2, 3, 6, 12, 13, 40, 99]) for _ in range(400)}
    table = spark.createDataFrame([*words.items(), (None, 3), ("none", None)], "word string, n bigint").repartition(3)
    got = spelling.spelling_variants(table).collect()
    assert len(got) == len(words) and {tuple(r) for r in got} == variants(words)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark, odd_texts, no_docs):
    texts = [*(t for _, t in odd_texts), "Straße STRASSE straße x1straßeŁnaïve÷× É1é" * 3, "ÀÉÎÕÜ " * 5]
    runs = lambda t: re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = Counter(w for t in texts for w in runs(t))
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == {w: n for w, n in want.items() if n >= 3 and len(w) >= 5}
    assert spelling.count_words(no_docs).count() == 0
