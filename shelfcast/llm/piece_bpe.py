"""Encodes texts with a SentencePiece BPE model, and decodes them again.

Byte-pair encoding merges the best pair until none is left, which takes a priority queue
over the whole text. Here a table keeps the last token of each prefix's encoding instead.
That token is unique: of all vocabulary entries that end at a position, which an
automaton finds in one pass, only one is compatible with the last token of the prefix
before it. Two tokens are compatible if merging their joined text gives just these two,
which the order of the merges in each of them tells.
The ids are then read off the table from the end backwards, so time is linear in the text.

No entry of such a vocabulary goes on after a space, and few have both letters and marks.
So words, and the letters and marks in them, are encoded by themselves, and the ids of
short ones are kept for their next occurrence.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from shelfcast.llm.documents import beside_text, small_batches

SPACE = "▁"
#: Stands between words while a text is split; not a character.
CUT = "\uffff"
#: Ways to divide texts, the finest first: into Latin letters and others, or at spaces only.
DIVISIONS = (
    f"{SPACE}*[A-Za-zÀ-ɏ]+|{SPACE}*[^{SPACE}A-Za-zÀ-ɏ]+|{SPACE}+",
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",
)
CACHED_WORDS, CACHED_LENGTH, CACHED_PAIRS = 400_000, 32, 1 << 18
#: Bytes of text in work at a time.
BATCH = 8 << 20


class PieceTokenizer:
    """Encoder and decoder for the BPE model at ``path``, which must have pieces for single bytes."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(len(model))]
        of_byte = [i for i in range(len(model)) if model.is_byte(i)]
        if len(of_byte) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        self.byte_ids = {int(names[i][1:-1], 16): i for i in of_byte}
        marks = {i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i)}
        self.ids = {name: i for i, name in enumerate(names) if i not in marks and not model.is_byte(i)}
        whole = [x for x in DIVISIONS if all(re.fullmatch(x, name) for name in self.ids)]
        if not whole:
            raise ValueError(f"{path} has pieces that go on after a space")
        self.parts = re.compile(whole[0]).findall
        self.names, self.sizes = names, [len(x) for x in names]
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        surfaces = {i: name.replace(SPACE, " ").encode() for name, i in self.ids.items()}
        surfaces |= {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.surfaces = pa.array([surfaces.get(i, b"") for i in range(len(names))], pa.large_binary())
        self.known: dict[str, bytes] = {}
        self.merges = cache(self._merges)
        self.compatible = lru_cache(CACHED_PAIRS)(self._compatible)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all pieces in a text; decoding does without."""
        automaton = ahocorasick.Automaton()
        for name, i in self.ids.items():
            automaton.add_word(name, i)
        automaton.make_automaton()
        return automaton

    def _merges(self, token: int) -> tuple[list[float], list[str], list[str]] | None:
        """How BPE makes up a token from characters, or None if it makes something else of them.

        The scores of the merges in order, and the first and the last part before each of
        them. The best pair is merged first, the leftmost of equals.
        """
        parts, scores, firsts, lasts = list(self.names[token]), [], [], []
        while True:
            firsts.append(parts[0])
            lasts.append(parts[-1])
            pairs = [(-self.scores[x], i) for i, x in enumerate(map("".join, zip(parts, parts[1:], strict=False))) if x in self.scores]
            if not pairs:
                return None if len(parts) > 1 else ([*scores, -math.inf], firsts, lasts)
            cost, at = min(pairs)
            scores.append(-cost)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether both tokens are made up before a pair across their border would be merged."""
        one, other = self.merges(left), self.merges(right)
        if one is None or other is None:
            return False
        i = j = 0
        while True:
            before, after = one[0][i], other[0][j]
            across = self.scores.get(one[2][i] + other[1][j], -math.inf)
            if across > before and across >= after:
                return False
            if before == after == -math.inf:
                return True
            i, j = (i + 1, j) if before >= after else (i, j + 1)

    def _encode_word(self, word: str) -> bytes:
        parts = self.parts(word)
        if len(parts) == 1:
            found = self._encode_part(word)
        else:
            found = b"".join([self.known.get(x) or self._encode_word(x) for x in parts])
        if len(word) <= CACHED_LENGTH:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def _encode_part(self, word: str) -> bytes:
        last = [-1] * (len(word) + 1)  # the last token of each prefix; -1 for a character without a piece
        sizes, compatible = self.sizes, self.compatible
        for end, token in self.automaton.iter(word):
            if last[end + 1] < 0:
                start = end + 1 - sizes[token]
                if not start or last[start] < 0 or compatible(last[start], token):
                    last[end + 1] = token
        ids, end = [], len(word)
        while end:
            if last[end] < 0:
                ids += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
                end -= 1
            else:
                ids.append(last[end])
                end -= sizes[last[end]]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit numbers, without marks for begin and end."""
        text = self.model.normalize(text)
        if CUT in text or 2 * SPACE in text:
            words = self.parts(text)
        else:
            words = text.replace(SPACE, CUT + SPACE).split(CUT)
        known, encode = self.known.get, self._encode_word
        return b"".join([known(x) or encode(x) for x in words])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; marks have none, and the space that encoding puts first is taken off."""
        pieces = self.surfaces.take(ids.flatten())
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        bounds = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])]
        joined = memoryview(pieces.buffers()[2] or b"")
        texts = [str(joined[a:b], "utf-8", "replace") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        return pa.array([x.removeprefix(" ") for x in texts], pa.string())


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer at ``path``, once per Python process, as tasks follow each other in it."""
    return PieceTokenizer(path)


def encode(docs: DataFrame, model: str, end: bool = True, decoded: bool = False) -> DataFrame:
    """The token ids of every text: (doc, ids), and with ``decoded`` the text that they decode to: (doc, ids, text).

    ``doc`` has the columns of ``docs`` except the text, ``model`` is the path of a model
    file on every machine. With ``end``, the end mark follows each text. A null text
    counts as empty.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model)
        mark = np.array([tokenizer.model.eos_id()] if end else [], np.int32).tobytes()
        for batch in small_batches(batches, BATCH):
            found = [tokenizer.encode(x or "") + mark for x in batch.column("text").to_pylist()]
            offsets = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
            texts = [tokenizer.decode(ids)] if decoded else []
            yield pa.RecordBatch.from_arrays([batch.column("doc"), ids, *texts], schema.names)

    rows = beside_text(docs)
    schema = StructType([rows.schema["doc"]]).add("ids", ArrayType(IntegerType()))
    if decoded:
        schema = schema.add("text", StringType())
    return rows.mapInArrow(compute, schema)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The texts of token ids: (doc, ids, text), for rows as ``encode`` returns them. Null ids give an empty text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model)
        for batch in small_batches(batches, BATCH):
            ids = batch.column("ids").fill_null([])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), ids, tokenizer.decode(ids)], ["doc", "ids", "text"])

    return encoded.select("doc", "ids").mapInArrow(compute, encoded.select("doc", "ids").schema.add("text", StringType()))
