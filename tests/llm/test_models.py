"""Learned models on made-up texts: held-out accuracy, and exact likelihoods against plain sums."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import chains, hidden_markov, language_id, quality_model, toxicity

TONGUES = {"aa": ["ba", "bo", "bi", "bu"], "kk": ["ka", "ko", "ki", "ku"], "zz": ["za", "zo", "zi", "zu"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(TONGUES[lang], k=rng.randrange(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [(i, "\n".join(sentence(rng, lang, rng.randrange(1, 20)) for _ in range(rng.randrange(1, 8))), lang)
            for i, lang in enumerate(rng.choices(list(TONGUES), k=400))]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", 0) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_recursions_match_all_paths():
    rng = np.random.default_rng(1)
    first, moves, lengths = rng.random(2), rng.random((2, 2)), np.array([3, 0, 1, 4])
    emitted = rng.random((8, 2))
    layout = chains.Layout.of(lengths)
    states, scales = chains.forward(first, moves, emitted[layout.order], layout)
    joint, counts = chains.posterior(states, moves, emitted[layout.order], layout)
    joint, logs = layout.restored(joint), layout.restored(np.log(scales))
    totals = chains.log_weights(first, moves, emitted, np.arange(8), lengths)
    ends = np.cumsum(lengths)
    assert totals == pytest.approx([logs[b - n : b].sum() / math.log(10) for n, b in zip(lengths, ends, strict=True)])
    at, expected = 0, np.zeros((2, 2))
    for n in lengths:
        if not n:
            continue
        total, weights, moved = 0.0, np.zeros((n, 2)), np.zeros((2, 2))
        for path in np.ndindex(*[2] * n):
            p = first[path[0]] * math.prod(emitted[at + t, s] for t, s in enumerate(path))
            p *= math.prod(moves[a, b] for a, b in zip(path, path[1:], strict=False))
            total += p
            for t, s in enumerate(path):
                weights[t, s] += p
            for a, b in zip(path, path[1:], strict=False):
                moved[a, b] += p
        assert logs[at : at + n].sum() == pytest.approx(math.log(total))
        assert joint[at : at + n] == pytest.approx(weights / total)
        expected += moved / total
        at += n
    assert counts == pytest.approx(expected)


def test_languages_of_unseen_and_mixed_texts(spark, corpus):
    rng = random.Random(2)
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 ... 7", None), (1003, "Ω", None),
           (1004, sentence(rng, "aa", 30) + " " + sentence(rng, "kk", 10), None)]
    rows = {r.doc_id: r for r in language_id.identify_languages(documents(spark, corpus + odd)).collect()}
    assert len(rows) == len(corpus) + len(odd)
    for i, _, _ in corpus:
        assert rows[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
    unseen = [(rows[i].lang_pred, lang) for i, _, lang in corpus if rows[i].held_out]
    assert np.mean([a == b for a, b in unseen]) > 0.97
    assert [rows[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and rows[1003].lang_pred in TONGUES
    assert rows[1004].lang_pred == "aa" and 1 <= rows[1004].switches <= 5
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_toxicity_of_unlabelled_texts(spark, corpus):
    """The bad words are made up."""
    rng = random.Random(3)
    rows, labels = [], []
    for i, text, lang in corpus * 3:
        k, bad = len(rows), rng.random() < 0.3
        rows.append((k, text + (" grumpf! Snork, " * rng.randrange(1, 3) if bad else ""), lang))
        if k % 3:
            labels.append((k, int(bad)))
    rows += [(5000, None, "aa"), (5001, "", "aa")]
    graded = toxicity.grade_toxicity(documents(spark, rows), spark.createDataFrame([*labels, (7777, 1), (8, None)], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in graded.collect()}
    assert len(found) == len(rows)
    for k, text, _ in rows:
        assert found[k].toxic == ("grumpf" in (text or "")), text
        assert 0 <= found[k].severity <= 3


def test_a_bounded_sample_gives_the_verdicts_of_the_full_one():
    """Made-up documents, a tenth of them toxic; all toxic ones are in the sample but a part of the others."""
    rng = np.random.default_rng(3)
    toxic = np.arange(4000) % 10 == 0
    words = [np.flatnonzero(rng.random(40) < np.where(np.arange(40) < 8, 0.35 if bad else 0.08, 0.2)) for bad in toxic]
    grades = toxic.astype(int)
    full = toxicity.fit_ordinal(words, grades)
    picked = np.flatnonzero(toxic | (np.arange(4000) % 4 == 1))
    share, own = toxic.mean(), toxic[picked].mean()
    counts = np.where(toxic[picked], share / own, (1 - share) / (1 - own))
    sampled = toxicity.fit_ordinal([words[i] for i in picked], grades[picked], counts)
    plain = toxicity.fit_ordinal([words[i] for i in picked], grades[picked])

    def verdicts(model):
        return model.above(np.array([model.weights[x].sum() for x in words]))[:, 0] >= 0.5

    changed = (verdicts(full) != verdicts(sampled)).sum()
    assert changed < 0.02 * len(words) and changed < (verdicts(full) != verdicts(plain)).sum() / 2


def test_languages_with_repeated_ids_without_a_language(spark, corpus):
    rows = [(i, "the river and the wood " * 40, "en", "a", 1) for i in range(40)]
    rows += [(i, "der fluss und das holz " * 40, "de", "a", 1) for i in range(40, 80)]
    rows += [(i, None if i % 2 else "x" * 100_000, None, "a", 1) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = language_id.identify_languages(docs).collect()
    assert len(found) == 160
    assert sum(r.lang_pred == ("en" if r.doc_id < 40 else "de") for r in found) >= 80


def test_quality_of_held_out_texts(spark, corpus):
    rows = [(i, text if i % 3 else text.replace(" ", "%% ").upper(), lang) for i, text, lang in corpus * 1]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _, _ in rows], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_model.score_quality(documents(spark, [*rows, (900, None, "aa")]), labels).collect()}
    unseen = [i for i, _, _ in rows if found[i].held_out]
    assert np.mean([found[i].predicted == int(i % 3 > 0) for i in unseen]) > 0.9
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in found.values()) and 900 in found


def test_isotonic_fit_rises():
    x, y = quality_model.isotonic(np.array([3.0, 1, 2, 4]), np.array([0.0, 0, 1, 1]))
    assert y.tolist() == [0, 0.5, 1] and x.tolist() == [1, 2.5, 4]


def test_likelihoods(spark, corpus, monkeypatch):
    monkeypatch.setattr(hidden_markov, "KNOWN", 40)
    rows = [*corpus, (1000, None, "aa"), (1001, "never seen before", "aa"), (1002, "", "aa")]
    found = {r.doc_id: r for r in hidden_markov.score_texts(documents(spark, rows)).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, _ in rows}
    counts = Counter(w for i, x in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in x)
    total, kinds = sum(counts.values()), len(counts)
    for i, x in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(x), sum(counts[w] > 0 for w in x), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in x))
        assert r.score < 0
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_empty_tables(spark):
    docs = documents(spark, [])
    nothing = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert language_id.identify_languages(docs).count() == 0
    assert toxicity.grade_toxicity(docs, nothing).count() == 0
    assert quality_model.score_quality(docs, nothing).count() == 0
    assert hidden_markov.score_texts(docs).count() == 0
