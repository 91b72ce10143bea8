"""Scores of the learned models against plain versions of their formulas, on made-up data."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfcast.llm import hidden_markov, quality_model, toxicity


def test_text_likelihood_is_the_sum_over_states_times_word_shares(spark, monkeypatch):
    """Most words are rare here, so their counts come from the joined table."""
    monkeypatch.setattr(hidden_markov, "KNOWN", 20)
    learnt = []
    train = hidden_markov.train
    monkeypatch.setattr(hidden_markov, "train", lambda encoded: learnt.append(train(encoded, rounds=2)) or learnt[0])
    rng = random.Random(4)
    words = [a + b for a in "bdfgk" for b in ("a", "o", "an", "ono", "É")]
    texts = {i: " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randrange(0, 40))) for i in range(120)}
    texts |= {500: None, 501: "Never SEEN before", 502: "ba " * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.score for r in hidden_markov.score_texts(docs).collect()}
    assert found.keys() == texts.keys()

    tokens = {i: (t or "").encode().lower().split() for i, t in texts.items()}
    counts = Counter(w for i, x in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in x)
    frequent = {w: k for k, w in enumerate(sorted(counts, key=lambda w: (-counts[w], hidden_markov._key(w)))[:20])}
    mass = defaultdict(lambda: 1)
    for word, n in counts.items():
        if word not in frequent:
            mass[hidden_markov.ending_class(word)] += n + 1
    model = learnt[0]
    for i, sequence in tokens.items():
        states, total = model.first, 0.0
        for at, word in enumerate([*sequence, None]):
            group = hidden_markov.END if word is None else frequent.get(word, hidden_markov.ending_class(word))
            share = 1.0 if word is None or word in frequent else (counts[word] + 1) / mass[group]
            states = (states @ model.moves if at else states) * model.emissions[group]
            total += math.log10(states.sum() * share)
            states = states / states.sum()
        assert found[i] == pytest.approx(total, rel=1e-6), i


def test_quality_fit_is_the_ridge_fit_of_all_rows(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(300, 4)) * [1, 5, 0.1, 1] + [0, 3, 0, 1]
    good = (values[:, 0] ** 2 + rng.normal(size=300) * 0.1 < 0.8).astype(int)
    fold = np.arange(300) % 2
    rows = spark.createDataFrame([(int(g), int(f), v.tolist()) for g, f, v in zip(good, fold, values, strict=True)], "good int, fold int, values array<double>")
    model = quality_model.fit_quality(rows.repartition(7))

    features = model.features(values)
    padded = np.concatenate([features[fold == 0], np.sqrt(quality_model.RIDGE) * np.eye(features.shape[1])])
    wanted = np.concatenate([good[fold == 0], np.zeros(features.shape[1])])
    weights = np.linalg.lstsq(padded, wanted, rcond=None)[0]
    assert model.weights == pytest.approx(weights, abs=1e-8)

    raw, y = features[fold == 1] @ weights, good[fold == 1][np.argsort(features[fold == 1] @ weights)]
    # The least-squares rising fit at i is the largest, over starts up to i, of the least mean of a stretch that covers i.
    means = np.array([[y[a : b + 1].mean() if a <= b else np.nan for b in range(len(y))] for a in range(len(y))])
    rising = np.array([max(means[a, i:].min() for a in range(i + 1)) for i in range(len(y))])
    at = np.sort(raw)
    centres = np.array([at[rising == level].mean() for level in np.unique(rising)])
    assert model.score(values) == pytest.approx(np.interp(features @ weights, centres, np.unique(rising)), abs=1e-6)


def test_wave_features_approximate_the_gaussian_kernel(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(40, 5))
    rows = spark.createDataFrame([(i % 2, i // 2 % 2, v.tolist()) for i, v in enumerate(values)], "good int, fold int, values array<double>")
    model = quality_model.fit_quality(rows)
    waves = model.features(values)[:, :-1]
    scaled = (values - values.mean(0)) / values.std(0)
    distances = ((scaled[:, None] - scaled[None]) ** 2).sum(2)
    assert np.abs(waves @ waves.T - np.exp(-distances / (2 * quality_model.WIDTH**2))).mean() < 0.06


def test_no_nearby_ordinal_model_is_likelier():
    rng = np.random.default_rng(7)
    words = [np.flatnonzero(rng.random(6) < 0.4) for _ in range(600)]
    scale = np.array([sum((1.5, 0.8, -1.0, 0.0, 0.5, 0.0)[k] for k in x) for x in words]) + rng.logistic(size=600)
    grades = np.digitize(scale, [0.5, 1.5, 3.0])
    model = toxicity.fit_ordinal(words, grades, rounds=1500)

    def cost(weights, thresholds):
        total = 0.15 * (weights**2).sum()
        for x, grade in zip(words, grades, strict=True):
            over = [1.0, *(1 / (1 + math.exp(t - weights[x].sum())) for t in thresholds), 0.0]
            total -= math.log(max(over[grade] - over[grade + 1], 1e-12))
        return total

    weights, thresholds = model.weights[:6].astype(float), model.thresholds
    least = cost(weights, thresholds)
    assert (np.diff(thresholds) > 0).all()
    for k in range(6):
        for step in (-0.1, 0.1):
            assert cost(weights + step * (np.arange(6) == k), thresholds) > least
    for k in range(3):
        for step in (-0.1, 0.1):
            assert cost(weights, thresholds + step * (np.arange(3) == k)) > least
