"""Piece encoding and decoding against the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import piece_bpe


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_match_the_library(make_docs, model):
    rng = random.Random(1)
    signs = " ▁  aaabetnd\n\t.,01é☃𓀀中文的字\x00ab"
    texts = [" " * n + x for n in range(40) for x in ("", "a", "▁b")] + ["ab" * n for n in range(30)]
    texts += ["".join(rng.choices(signs, k=rng.randrange(80))) for _ in range(500)]
    texts += [None, "<s>", "</s><0x0A>", "a" * 50_000, "no end " * 20_000, "中文" * 5_000]
    docs = make_docs(list(enumerate(texts))).withColumnRenamed("lang", "ids")
    found = {r.doc.doc_id: r for r in piece_bpe.decode(piece_bpe.encode(docs, model), model).collect()}
    at_once = {r.doc.doc_id: (r.ids, r.text) for r in piece_bpe.encode(docs, model, decoded=True).collect()}
    assert at_once == {i: (r.ids, r.text) for i, r in found.items()}
    library = SentencePieceProcessor(model_file=model)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert found[i].ids == ids
        assert found[i].text == library.decode(ids)


def test_no_rows_and_no_end_mark(make_docs, model):
    assert piece_bpe.decode(piece_bpe.encode(make_docs([]), model), model).count() == 0
    rows = piece_bpe.encode(make_docs([(1, None), (1, "a"), (1, "a")]), model, end=False).collect()
    assert sorted(r.ids for r in rows) == [[], [264], [264]]
