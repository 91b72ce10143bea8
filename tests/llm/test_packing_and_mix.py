"""Packing as an exact round trip, its cuts against all choices, and the mix against its targets."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shelfcast.llm import packing, source_mix
from shelfcast.llm.documents import WORD

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer in TOKENIZER_DIR")
def test_pieces_hold_every_token_once(make_docs):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    words = ["The", "river", "rose,", "slowly.", "It's", "don't", "é", "Ünter?", "a1b2.", "3.14", "<|endoftext|>", "x\ty", "...", "\n", "ÉTÉ!"]
    texts = [None, "", "one", " ".join(rng.choice(words) for _ in range(9000)), "z" * 9000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(200))) for _ in range(120)]
    rows = packing.pack(make_docs(list(enumerate(texts))), TOKENIZER, length=256).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.length > 0 and zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids)}
    padding = total = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        size = sum(r.length for r in own)
        assert size <= 256
        total += size
        padding += 0 if size & (size - 1) == 0 else 256 - size
    assert padding < 0.05 * total


def test_cuts_cost_no_more_than_any_others():
    rng = random.Random(2)
    for _ in range(60):
        places, costs = [], []
        for _ in range(rng.randrange(1, 12)):
            places.append((places[-1] if places else 0) + rng.randrange(1, 7))
            costs.append(rng.choice([0, 3, 9]))

        def cost(cuts, places=places, costs=costs):
            begins = [0, *cuts[:-1]]
            if any(b - a > 10 for a, b in zip(begins, cuts, strict=True)):
                return 10**9
            return sum(10 - b + a + costs[places.index(b)] for a, b in zip(begins, cuts, strict=True))

        every = [[p for k, p in enumerate(places[:-1]) if n >> k & 1] + places[-1:] for n in range(1 << (len(places) - 1))]
        assert cost(packing.choose_cuts(places, costs, 10)) == min(map(cost, every))


def test_targets_respect_weights_and_limits():
    targets = source_mix.target_sizes({"a": 1000, "b": 10, "c": 500, None: 90})
    assert targets["b"] == 30 and targets[None] == pytest.approx(1570 / 5) or targets[None] == 270
    assert sum(targets.values()) == pytest.approx(1600)
    assert targets["c"] == pytest.approx(3 * targets["a"])
    assert source_mix.target_sizes({}) == {}


def test_mix_meets_targets_and_repeats(make_docs):
    import re

    rng = random.Random(3)
    sources = ["a", "a", "a", "a", "b", "c", None]
    rows = [(i, " ".join(["word"] * rng.randrange(0, 900)), rng.choice(sources)) for i in range(400)]
    rows += [(1000, None, "a"), (1001, " \n", None), (1002, "tiny source", "z")]
    docs = make_docs(rows)
    first = source_mix.taken_by_document(docs).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, source_mix.taken_by_document(docs.repartition(5)).collect()))
    texts, by_source = {r[0]: r for r in rows}, defaultdict(int)
    assert len(first) == len(rows)
    for r in first:
        assert r.size == len(re.findall(WORD, texts[r.doc_id][1] or "")) and 0 <= r.taken <= 3 * r.size
        by_source[texts[r.doc_id][2]] += r.taken
    for source, target in {(texts[r.doc_id][2], r.target) for r in first}:
        assert abs(by_source[source] - target) <= 1
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert words == {r.doc_id: r.taken for r in first if r.taken}


def test_mixed_documents_stay_whole(make_docs):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{k}" for k in range(rng.randrange(1, 900))), "abc"[i % 3]) for i in range(300)]
    texts, cut = {r[0]: r for r in rows}, defaultdict(int)
    for r in source_mix.mixed_documents(make_docs(rows)).collect():
        assert texts[r.doc_id][1].startswith(r.text)
        cut[r.source] += r.text != texts[r.doc_id][1]
    assert set(cut) == set("abc") and max(cut.values()) <= 1


def test_permutations_use_every_block_once():
    for size in (1, 2, 12, 97, 4096):
        orders = set()
        for turn in range(5):
            step, start = source_mix.permutation(size, "source", turn)
            order = tuple((start + step * i) % size for i in range(size))
            assert sorted(order) == list(range(size))
            orders.add(order)
        assert len(orders) == 5 or size < 12


def test_another_seed_deals_documents_to_other_shards(make_docs):
    rng = random.Random(5)
    docs = make_docs([(i, " ".join(["w"] * rng.randrange(1, 90)), "abc"[i % 3]) for i in range(600)])
    first, second = (
        {r.doc_id: r for r in source_mix.taken_by_document(docs, seed=seed, block_words=100, shards=8).collect()} for seed in (0, 1)
    )
    assert sum(first[i].shards != second[i].shards for i in first) > 300
    assert {x for r in first.values() for x in r.shards} == set(range(8))
    for found in (first, second):
        for source in range(3):
            assert abs(sum(r.taken for i, r in found.items() if i % 3 == source) - found[source].target) <= 1


def test_mix_takes_documents_whose_ids_repeat_or_are_missing(make_docs):
    rows = [(None if i % 3 else 7, " ".join([f"d{i}"] * (i + 1)), "a") for i in range(30)]
    texts = [r.text for r in source_mix.mixed_documents(make_docs(rows)).collect()]
    assert sorted(texts) == sorted(r[1] for r in rows)


def test_empty_tables(make_docs):
    assert source_mix.taken_by_document(make_docs([])).count() == 0
    assert source_mix.mixed_documents(make_docs([])).count() == 0
