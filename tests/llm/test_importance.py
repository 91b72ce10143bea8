"""Importance resampling against a plain version."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from shelfcast.llm import importance

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs_of(text, runs):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORDS.findall(lowered)
    return len(words), [" ".join(words[i : i + n]) for n in range(runs[0], runs[1] + 1) for i in range(len(words) - n + 1)]


def plain_draw(rows, target, runs, buckets, percent, least):
    def count(texts):
        return Counter(crc32(x.encode()) % buckets for t in texts for x in runs_of(t, runs)[1])

    s, t = count([x for _, x in rows]), count(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    found = []
    for doc_id, text in rows:
        n, features = runs_of(text, runs)
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
            for b in (crc32(x.encode()) % buckets for x in features)
        )
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        found.append((doc_id, n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((x for x in found if x[1] >= least), key=lambda x: (-x[4], x[0] is None, x[0] or 0))
    ranks = {id(x): i + 1 for i, x in enumerate(fit[: len(fit) * percent // 100])}
    return sorted(((x[0], *x[2:], ranks.get(id(x))) for x in found), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["The", "É", "été", "x1", "don't", "a-b", "ﬁ", "中文", "z" * 300, "UPPER", "_", "\x00", " "] + [f"w{i}" for i in range(50)]
    texts = ["".join(rng.choice(words) + rng.choice(" \n\t.,") for _ in range(rng.randrange(0, 90))) for _ in range(120)]
    return list(enumerate([*texts, None, "", " .,", "one", texts[0], texts[0]])) + [(3, texts[3]), (None, texts[5])]


@pytest.mark.parametrize("runs", [(1, 1), (1, 3), (2, 2)])
def test_draw_matches_the_plain_version(spark, make_docs, rows, runs):
    target = ["w1 w2 w3 the w1", None, "", "中文 w1 w2"]
    texts = spark.createDataFrame([(x,) for x in target], "text string")
    found = importance.draw(make_docs(rows), texts, percent=30, runs=runs, buckets=500)
    ours = sorted((tuple(r) for r in found.select("doc.doc_id", "n_features", "weight", "score", "rank").collect()), key=str)
    assert ours == plain_draw(rows, target, runs, 500, 30, 20)


def test_drawn_documents_are_whole(spark, make_docs, rows):
    docs = make_docs(rows).withColumnRenamed("source", "rank")
    kept = importance.resample(docs, spark.createDataFrame([("w1",)], "text string"), percent=50)
    assert kept.columns == docs.columns
    whole = {(x, y) for x, y in rows}
    drawn = [(r.doc_id, r.text) for r in kept.collect()]
    assert set(drawn) <= whole and len(drawn) == sum(runs_of(t, (1, 1))[0] >= 20 for _, t in rows) // 2


def test_tables_without_words(spark, make_docs):
    empty = spark.createDataFrame([], "text string")
    assert importance.draw(make_docs([]), empty).count() == 0
    row = importance.draw(make_docs([(1, None)]), empty).first()
    assert (row.n_features, row.weight, row["rank"]) == (0, 0, None)
