"""Near-duplicate documents and vectors against all-pairs versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm import embedding_dedup, simhash_dedup
from shelfcast.llm.components import connected_components


def components(nodes, pairs):
    """Smallest reachable node of each node, by repeated relabelling."""
    label = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_hubs_and_loops(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(0, 70)] + [(100, i) for i in range(101, 160)] + [(5000, 5000)]
    pairs += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    rng.shuffle(pairs)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    expected = components(linked, [x for x in pairs if x[0] != x[1]])
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_document_groups_match_all_pairs(make_docs):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [rng.choice(vocabulary) for _ in range(400)]
    texts = [" ".join(base[:i] + ["x"] + base[i + 1 :]) for i in range(0, 400, 10)]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(60)]
    texts += [None, "", " \n", "One two", "one  TWO", "Ä b c d", "ä b c d", texts[0], texts[0].upper()]
    prints = [plain_fingerprint(x) for x in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = components(range(len(texts)), pairs)
    docs = make_docs(list(enumerate(texts))).withColumn("fingerprint", F.lit("own"))
    rows = simhash_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.fingerprint % (1 << 64) == prints[row.doc_id]
        assert row.component_id == expected[row.doc_id]
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_one_of_each_group_stays_whatever_the_ids(make_docs):
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    docs = make_docs([(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three)])
    kept = [(r.doc_id, r.text) for r in simhash_dedup.keep_one_of_each(docs).collect()]
    assert len(kept) == 3 and set(kept) == {(1, one), (2, two), (None, three)}


def test_fingerprints_within_the_distance_share_a_cell(spark):
    rng = random.Random(4)
    values = []
    for _ in range(100):
        value = rng.getrandbits(64)
        values.append((value, value ^ sum(1 << b for b in rng.sample(range(64), 4))))
    signed = [(x - (1 << 64) if x >> 63 else x,) for pair in values for x in pair]
    found = simhash_dedup.similar_fingerprints(spark.createDataFrame(signed, "fingerprint long")).distinct()
    assert found.count() == 100


def test_large_groups_give_few_links_and_stay_together(spark, monkeypatch):
    """Made-up fingerprints: one group of near-copies around a centre, a chain, and unrelated ones."""
    monkeypatch.setattr(simhash_dedup, "CROWD", 500)
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(3000)}
    chain = [rng.getrandbits(64)]
    for at in range(0, 60, 4):
        chain.append(chain[-1] ^ (15 << at))
    values = [*values, *chain, *(rng.getrandbits(64) for _ in range(2000))]
    array = np.array(values, np.uint64)
    pairs = [
        (values[i], values[j]) for i in range(len(values))
        for j in np.flatnonzero(np.bitwise_count(array[:i] ^ array[i]) <= 4).tolist()
    ]
    expected = components(values, pairs)
    signed = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in values], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash_dedup.similar_fingerprints(signed).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert components(values, links) == expected
    assert len(pairs) > 300_000 and len(links) < 100 * len(values)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: a large tight group, pairs at many angles, and loose groups."""
    rng = np.random.default_rng(5)
    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    rows = [*unit(unit(rng.normal(size=64)) + 0.012 * rng.normal(size=(300, 64)))]
    for cosine in np.linspace(0.85, 0.999, 150):
        a, b = unit(rng.normal(size=(2, 64)))
        b = unit(b - (a @ b) * a)
        rows += [a, cosine * a + np.sqrt(1 - cosine**2) * b]
    rows += [*unit(unit(rng.normal(size=64)) + 0.045 * rng.normal(size=(40, 64)))]
    return [(3 * rng.random() + 0.1) * x for x in rows] + [rows[0], rows[0]]


def test_vector_links_match_all_pairs(spark, vectors):
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63]
    data = [(i, [float(v) for v in x]) for i, x in enumerate(vectors)] + [(10_000 + i, x) for i, x in enumerate(odd)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    assert len(rows) == len(data)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    links = np.array([rows[i].n_links for i in range(len(unit))])
    assert (links <= linked.sum(1)).all()
    assert links.sum() >= 0.97 * linked.sum()
    assert (links[:300] == linked.sum(1)[:300]).mean() > 0.97
    for i in range(len(odd)):
        assert tuple(rows[10_000 + i]) == (10_000 + i, 0, 10_000 + i, True)
    assert all(r.kept == (r.component_id == r.vec_id) for r in rows.values())


@pytest.mark.parametrize("share", [0.02, 0.1, 0.33])
def test_links_inside_a_large_loose_group_are_found(spark, share):
    """Made-up vectors, some of them in one group whose members have a cosine of about 0.92."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    size = int(share * len(vectors))
    vectors[:size] = vectors[0] + np.sqrt(1 / 0.92 - 1) * vectors[:size]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    links = np.array([rows[i].n_links for i in range(len(vectors))])
    assert (links <= linked.sum(1)).all()
    assert links.sum() >= 0.95 * linked.sum()
    assert {rows[i].component_id for i in range(size)} == {0}


@pytest.mark.parametrize("size", [2, 4, 10])
def test_links_in_small_tables(spark, size):
    """Made-up vectors in close pairs, the first pair equal."""
    rng = np.random.default_rng(size)
    vectors = np.repeat(rng.normal(size=(size // 2, 16)), 2, 0)
    vectors[3::2] += 0.1 * rng.normal(size=(size // 2 - 1, 16))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = {tuple(r)[:3] for r in embedding_dedup.near_duplicates(table).collect()}
    assert rows == {(i, 1, i - i % 2) for i in range(size)}


def test_groups_too_small_for_the_sample_are_compared_in_blocks(spark, monkeypatch):
    """Made-up vectors with loose groups of which the first sample has three members at most."""
    monkeypatch.setattr(embedding_dedup, "LONG_LIST", 12)
    monkeypatch.setattr(embedding_dedup, "SAMPLE", 256)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for start in range(0, 120, 30):
        vectors[start : start + 30] = vectors[start] + np.sqrt(1 / 0.93 - 1) * vectors[start : start + 30]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    links = np.zeros(len(vectors), int)
    for r in embedding_dedup.near_duplicates(table).collect():
        links[r.vec_id] = r.n_links
    assert (links <= linked.sum(1)).all()
    assert links.sum() >= 0.95 * linked.sum()


def test_empty_tables(spark, make_docs):
    assert simhash_dedup.near_duplicates(make_docs([])).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
