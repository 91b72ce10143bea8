"""Names the language of every word with a linear-chain conditional random field.

A word's features are its affixes and character trigrams, hashed, and the word itself as
a lexicon entry. Learned transitions say how likely the language changes from one word
to the next, so that short and ambiguous words follow their neighbours, and passages in
another language stand out. The forward-backward recursion gives each word's
distribution; a document's language is the one with the largest sum.

The model learns from documents that are labelled as a whole. Its training chains join
stretches of different documents, so that changes of language occur in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import chains
from shelfcast.llm.documents import id_split, small_batches, utf8
from shelfcast.llm.sampling import sample_ids

FEATURES = 1 << 18
#: Words that one document gives to a training chain, and those of a chain.
STRETCH, CHAIN = 12, 48
LONG_WORD = 256


@dataclass
class WordTagger:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words on end, and where each word's begin.

    With a mark before and after the word, the first and last trigrams are its affixes.
    """
    text = np.frombuffer(b"\x02" + b"\x03\x02".join(words) + b"\x03", np.uint8).astype(np.int64)
    sizes = np.array([len(x) for x in words])  # a word with its marks has as many trigrams as bytes
    grams = (text[:-2] * 65_599 + text[1:-1]) * 65_599 + text[2:]
    begins = np.cumsum(sizes + 2) - sizes - 2
    inside = np.ones(len(text), bool)
    inside[begins + sizes] = inside[begins + sizes + 1] = False
    grams = (grams * 0x9E3779B1 >> 13) % (FEATURES // 2)
    lexicon = np.array([crc32(x) for x in words]) % (FEATURES // 2) + FEATURES // 2
    starts = np.cumsum(sizes + 1) - sizes - 1
    features = np.empty(int(sizes.sum()) + len(words), np.int64)
    own = np.zeros(len(features), bool)
    own[starts] = True
    features[own], features[~own] = lexicon, grams[inside[:-2]]
    return features, starts


def _number(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The different words, and each word's place among them."""
    places: dict[bytes, int] = {}
    numbers = np.array([places.setdefault(x, len(places)) for x in words], np.int64)
    return list(places), numbers


def cut_stretches(text: bytes) -> list[bytes]:
    """Up to eight stretches of a text, picked at random but always the same, for training chains.

    Of words over ``LONG_WORD`` bytes, only so many bytes are learnt from.
    """
    words = text.lower().split()
    picked = np.random.default_rng(crc32(text)).permutation(range(0, len(words), STRETCH))[: CHAIN // STRETCH * 2]
    return [b" ".join(x[:LONG_WORD] for x in words[at : at + STRETCH]) for at in picked]


def fit_tagger(parts: list[bytes], labels: list[str], rounds: int = 60, seed: int = 0) -> WordTagger:
    """Maximum likelihood on chains of stretches from labelled texts, with a small ridge penalty."""
    languages = sorted(set(labels))
    count = len(languages)
    rng = np.random.default_rng(seed)
    stretches = [(part.split(), languages.index(label)) for part, label in zip(parts, labels, strict=True)]
    # Half of the stretches follow one of the same language.
    order = sorted(range(len(stretches)), key=lambda i: (stretches[i][1], rng.random()))
    pairs = [order[i : i + 2] for i in range(0, len(order), 2)]
    mixed = [stretches[i] for k in rng.permutation(len(pairs)) for i in pairs[k]]
    per = CHAIN // STRETCH
    runs = [mixed[i : i + per] for i in range(0, len(mixed), per)]
    vocabulary, numbers = _number([w for run in runs for words, _ in run for w in words])
    truth = np.concatenate([np.full(len(words), y) for run in runs for words, y in run])
    lengths = np.array([sum(len(words) for words, _ in run) for run in runs])
    features, starts = word_features(vocabulary)
    used, features = np.unique(features, return_inverse=True)
    owner = np.repeat(np.arange(len(vocabulary)), np.diff(np.append(starts, len(features))))
    follows = np.ones(len(numbers), bool)
    follows[np.cumsum(lengths) - lengths] = False
    after = np.flatnonzero(follows)
    steps = np.zeros((count, count))
    np.add.at(steps, (truth[after - 1], truth[after]), 1)
    layout = chains.Layout.of(lengths)
    numbers, onehot = numbers[layout.order], np.eye(count)[truth[layout.order]]
    values = [np.zeros((len(used), count)), np.zeros((count, count))]
    means, squares = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
    for turn in range(1, rounds + 1):
        scores = np.add.reduceat(values[0][features], starts, axis=0)[numbers]
        emitted, moves = np.exp(scores - scores.max(1, keepdims=True)), np.exp(values[1])
        states, _ = chains.forward(np.ones((1, count)), moves, emitted, layout)
        joint, expected = chains.posterior(states, moves, emitted, layout)
        error = joint - onehot
        by_word = np.stack([np.bincount(numbers, error[:, k], len(vocabulary)) for k in range(count)], 1)[owner]
        slope = np.stack([np.bincount(features, by_word[:, k], len(used)) for k in range(count)], 1)
        for k, gradient in enumerate((slope + 0.1 * values[0], expected - steps + values[1])):
            means[k] = 0.9 * means[k] + 0.1 * gradient
            squares[k] = 0.99 * squares[k] + 0.01 * gradient**2
            values[k] -= 0.05 * means[k] / (1 - 0.9**turn) / (np.sqrt(squares[k] / (1 - 0.99**turn)) + 1e-6)
    weights = np.zeros((FEATURES, count), np.float32)
    weights[used] = values[0]
    return WordTagger(languages, weights, np.exp(values[1]).astype(np.float32))


def word_distributions(tagger: WordTagger, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The language distribution of every word of all texts on end, and each text's number of words.

    Each line is a chain.
    """
    lines = [[line.split() for line in x.lower().split(b"\n")] for x in texts]
    lengths = np.array([len(line) for text in lines for line in text], np.int64)
    sizes = np.array([sum(map(len, text)) for text in lines], np.int64)
    words = [w for text in lines for line in text for w in line]
    if not words:
        return np.zeros((0, len(tagger.languages)), np.float32), sizes
    vocabulary, numbers = _number(words)
    features, starts = word_features(vocabulary)
    scores = np.add.reduceat(tagger.weights[features], starts, axis=0)
    layout = chains.Layout.of(lengths)
    emitted = np.maximum(np.exp(scores - scores.max(1, keepdims=True)), 1e-12)[numbers[layout.order]]
    states, _ = chains.forward(np.ones((1, len(tagger.languages)), np.float32), tagger.moves, emitted, layout)
    joint, _ = chains.posterior(states, tagger.moves, emitted, layout)
    return layout.restored(joint), sizes


def identify_languages(docs: DataFrame, parts: int = 5, held_out: int = 0, most: int = 600) -> DataFrame:
    """The language of every document: (doc_id, held_out, lang_pred, score, switches).

    The tagger learns from at most ``most`` documents of each language in ``lang``, none
    of them in part ``held_out`` of the ids' hash split into ``parts``. ``score`` is
    the mean probability of the language over all words, ``switches`` how often the
    likeliest language changes from word to word. A text that is null or has no letter
    is 'und' with score 0, and so is every text if nothing is labelled. Rows with the same
    id are told apart by nothing else: each gets a row of its own, and all that have a
    language are learnt from if their id is picked.
    """
    out = id_split(F.col("doc_id"), parts) == held_out
    ids = sample_ids(docs.where(~out & F.col("lang").isNotNull() & F.col("text").isNotNull()), most, "lang")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(x, y) for text, y in zip(utf8(batch), batch.column("lang").to_pylist(), strict=True) for x in cut_stretches(text)]
            yield pa.RecordBatch.from_pylist([{"part": x, "lang": y} for x, y in found], pa.schema([("part", pa.binary()), ("lang", pa.string())]))

    chosen = docs.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id", "left_semi").where("lang is not null and text is not null")
    sample = sorted(chosen.select("text", "lang").mapInArrow(stretches, "part binary, lang string").collect())
    tagger = fit_tagger([bytes(x.part) for x in sample], [x.lang for x in sample]) if sample else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 8 << 20):
            texts = utf8(batch)
            named, scores, switches = ["und"] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
            if tagger:
                chances, sizes = word_distributions(tagger, texts)
                best, at = chances.argmax(1), 0
                for i, size in enumerate(sizes.tolist()):
                    if size and any(map(str.isalpha, texts[i].decode())):
                        share = chances[at : at + size].mean(0, dtype=np.float64)
                        named[i] = tagger.languages[int(share.argmax())]
                        scores[i] = min(1.0, share.max())
                        switches[i] = np.count_nonzero(np.diff(best[at : at + size]))
                    at += size
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(named), pa.array(scores), pa.array(switches)],
                ["doc_id", "held_out", "lang_pred", "score", "switches"],
            )

    schema = "doc_id long, held_out boolean, lang_pred string, score double, switches long"
    return docs.select("doc_id", out.alias("held_out"), "text").mapInArrow(predict, schema)
