"""Packs tokenized documents into training sequences, in order and with few bad cuts.

Each task lays its documents end to end and chooses where sequences end by dynamic
programming over the possible cuts: ends of documents cost nothing, ends of sentences a
little, and places within long sentences more. A sequence costs its padding. The best
predecessor of a cut is the minimum over a window of earlier cuts that moves forward
only, so a monotone queue finds all of them in linear time.

Sequences are padded to full length unless their length is a power of two, as training
on fixed shapes allows. What a task has left at its end is therefore cut into powers of
two, and takes no padding.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Costs of a cut, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 8, 64
#: Longest stretch without a place to cut.
STRIDE = 256
#: Tokens that are laid out before cuts are chosen.
BLOCK = 1 << 21
CACHED_WORDS = 1_000_000
#: Marks that a tokenizer splits from a letter before them.
CLOSING = frozenset(".,;:!?")


class WordTokenizer:
    """Token ids of texts, for tokenizers that never join characters across white space.

    Texts repeat most of their words, so ids are kept by word.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        ends = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.ends_sentence = np.array([x.removesuffix("</w>")[-1:] in {".", "!", "?"} for x in ends])

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        known = self.known
        fresh = set(words).difference(known)
        if fresh:
            if len(known) > CACHED_WORDS:  # words in use come back from the older half
                self.older, self.known = known, {}
                known, fresh = self.known, set(words)
            for word in [x for x in fresh if x in self.older]:
                known[word] = self.older[word]
                fresh.discard(word)
            # A word before a closing mark has the ids that it has by itself.
            marked = {x for x in fresh if x[-1:] in CLOSING and x[-2:-1].isalpha()}
            plain = list(fresh.difference(marked).union(y for x in marked for y in (x[:-1], x[-1])).difference(known))
            for word, found in zip(plain, self.tokenizer.encode_batch_fast(plain, add_special_tokens=False), strict=True):
                known[word] = array("I", found.ids).tobytes()
            for word in marked:
                known[word] = known[word[:-1]] + known[word[-1]]
        return b"".join(map(known.__getitem__, words))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer at ``path``, once per Python process, as tasks follow each other in it."""
    return WordTokenizer(path)


def cut_places(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end in the stream ``ids``, ascending, and the cost of each.

    ``ends`` has the positions after each document. No two places are further apart
    than ``STRIDE``.
    """
    marks = ends_sentence[ids]
    marks[ends - 1] = True
    natural = np.flatnonzero(marks) + 1
    before = np.concatenate(([0], natural[:-1]))
    extra = (natural - before - 1) // STRIDE
    starts = np.repeat(before, extra)
    steps = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    places = np.concatenate((natural, starts + steps * STRIDE))
    costs = np.full(len(places), INNER_CUT)
    costs[: len(natural)] = SENTENCE_CUT
    costs[np.searchsorted(natural, ends)] = 0
    order = np.argsort(places, kind="stable")
    return places[order], costs[order]


def choose_cuts(places: list[int], costs: list[int], length: int) -> list[int]:
    """Ends of sequences of at most ``length`` tokens, up to the last place, with the least total cost.

    A sequence costs its padding to ``length`` and the cost of the place where it ends.
    """
    at, best, back = [0, *places], [0], [0]
    queue: deque[int] = deque()
    worth: list[int] = []
    for j in range(1, len(at)):
        value = best[j - 1] + at[j - 1]
        while queue and worth[queue[-1]] >= value:
            queue.pop()
        worth.append(value)
        queue.append(j - 1)
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        best.append(worth[queue[0]] + length - at[j] + costs[j - 1])
        back.append(queue[0])
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def powers_of_two(size: int) -> list[int]:
    """``size`` as a sum of different powers of two, largest first."""
    return [1 << i for i in reversed(range(size.bit_length())) if size >> i & 1]


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizers file whose pre-tokenizer splits at white
    space; every executor must be able to read it. A document is its ids followed by
    ``end_id``; a null text counts as empty. Returns one row for each piece: doc_id,
    start (ids of its document before it), length, ids_crc32 (of its ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset (tokens
    before it in its sequence) and, if ``with_ids``, those ids as binary.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def emit(entries: list, stream: np.ndarray, cuts: list[int], first: int) -> pa.RecordBatch:
        """Pieces of the documents in ``entries``, (id, ids before the stream, all its ids, its place), between cuts."""
        rows: list[list] = [[] for _ in range(8)]
        k, begin = 0, 0
        data = stream.astype("<u4").tobytes()
        for doc_id, done, total, start, stop in entries:
            at = start
            while at < stop and k < len(cuts):
                until = min(stop, cuts[k])
                ids = data[4 * at : 4 * until]
                values = (doc_id, done + at - start, until - at, zlib.crc32(ids), total, first + k, at - begin, ids)
                for column, value in zip(rows, values, strict=True):
                    column.append(value)
                at = until
                if at == cuts[k]:
                    begin, k = at, k + 1
        arrays = [pa.array(x, pa.int64()) for x in rows[:7]]
        if with_ids:
            return pa.RecordBatch.from_arrays([*arrays, pa.array(rows[7], pa.binary())], [*names, "ids"])
        return pa.RecordBatch.from_arrays(arrays, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(tokenizer)
        last = array("I", [end_id]).tobytes()
        number = TaskContext.get().partitionId() << 40
        entries: list[tuple[int | None, int, int, int, int]] = []
        parts: list[bytes] = []
        size = 0

        def lay_out(final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, entries, parts, size
            stream = np.frombuffer(b"".join(parts), "<u4")
            places, costs = cut_places(stream, np.array([x[4] for x in entries]), coder.ends_sentence)
            cuts = choose_cuts(places.tolist(), costs.tolist(), length)
            cuts.pop()  # the last sequence isn't full: what follows may join it
            if final:
                at = cuts[-1] if cuts else 0
                for part in powers_of_two(size - at):
                    cuts.append(at := at + part)
            yield emit(entries, stream, cuts, number)
            number += len(cuts)
            cut = cuts[-1] if cuts else 0
            entries = [
                (i, done + max(0, cut - start), total, max(0, start - cut), stop - cut)
                for i, done, total, start, stop in entries if stop > cut
            ]
            parts, size = [stream[cut:].tobytes()], size - cut

        for batch in batches:
            ids = batch.column("doc_id")
            for k in range(batch.num_rows):
                data = coder.encode(batch.column("text")[k].as_py() or "") + last
                entries.append((ids[k].as_py(), 0, len(data) // 4, size, size + len(data) // 4))
                parts.append(data)
                size += len(data) // 4
                if size >= BLOCK:
                    yield from lay_out(False)
        if entries:
            yield from lay_out(True)

    schema = ", ".join(f"{x} long" for x in names) + (", ids binary" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(run, schema)
