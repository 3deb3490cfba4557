"""Packed token ids and packed sequences against encoding whole texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import packed_ids, packing
from starmart.llm.tokens import TextEncoder, read_tokenizer


def whole(tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts(tokenizers, name):
    path = os.path.join(tokenizers, name)
    coder, encode = TextEncoder(read_tokenizer(path), max_words=50), whole(path)
    characters = st.sampled_from(list("aB é_'s.,;!12½²\n\t   \x1c\x85ßΣ#|́中"))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(characters, max_size=30), max_size=4))
    def check(texts):
        ids, sizes = coder.encode(texts)
        assert [list(x) for x in np.split(ids, np.cumsum(sizes)[:-1])][: len(texts)] == [encode(t) for t in texts]

    check()


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31])
def test_bits_round_trip_with_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 10_001).astype(np.uint32)
    file = packed_ids.PackedFile(packed_ids.file_bytes([5, None], np.array([1, 10_000]), ids, bits))
    assert file.doc_ids == [5, None]
    for a, b in ((0, 10_001), (4095, 4097), (10_000, 10_001), (7, 7)):
        assert (file.ids(a, b) == ids[a:b]).all()


def test_token_index(spark, odd_docs, odd_texts, no_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    encode, start, want = whole(path), 0, []
    for i, text in sorted(odd_texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or "")):
        ids = encode(text) + [2]
        want.append((start, i, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = packed_ids.token_index(odd_docs, path, 2).select("start", "doc_id", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == want
    assert packed_ids.token_index(no_docs, path, 2).count() == 0


def test_packing_places_every_piece_once(odd_docs, odd_texts, no_docs, tokenizers):
    path, capacity = os.path.join(tokenizers, "word_bpe_49k.json"), 100
    encode = whole(path)
    want = Counter()
    for i, text in odd_texts:
        ids = encode(text) + [0]
        want.update((i, k // capacity, k, np.array(ids[k : k + capacity], "<u4").tobytes()) for k in range(0, len(ids), capacity))
    rows = packing.pack_documents(odd_docs, path, 0, capacity).collect()
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        assert (len(r.ids), crc32(r.ids)) == (4 * r.length, r.ids_crc32)
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert packing.pack_documents(no_docs, path, 0, capacity).count() == 0


def test_evolved_packings_are_whole_and_no_worse():
    chance = np.random.default_rng(0)
    lengths = Counter(chance.integers(20, 60, 400).tolist())
    first = packing.best_fit(lengths, Counter(), 100)
    found = packing.evolve(lengths, [], 100, seed=1, size=4, generations=30)
    for packed in found:
        assert sum((Counter({x: k * n for x, k in Counter(p).items()}) for p, n in packed.items()), Counter()) == lengths
        assert all(sum(p) <= 100 for p in packed)
    assert packing.fitness(found[0]) <= packing.fitness(first)
