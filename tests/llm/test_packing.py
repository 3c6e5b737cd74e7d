"""Packing: exact token round trip, full use of sequences, and cutting rules."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwise.llm import packing, tokens

TEXTS = [None, "", "one", "<|endoftext|> it's 12 o'clock\n\n  é\U0001f600", "word " * 5000, " \n" * 40, "x" * 3000,
         "Nicht der Hund, l'été"] + [f"text {k} " * (k % 37) for k in range(300)]


def test_ids_equal_the_vocabularys_own_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    for text in [*TEXTS, "a" + " " * 1_000_000 + "b", "\n" * 60_000 + "x\u3000\t" + "\u3000" * 70_000, " " * 50_000 + "\nend"]:
        assert tokens.token_ids(path, text).tolist() == own.encode(text or "", add_special_tokens=False).ids


def test_sequences_hold_every_document(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, piece string")
    vocabulary = tokens.default_vocabulary()
    packed = packing.pack(packing.document_pieces(docs, vocabulary), len(TEXTS)).cache()
    rows = packed.collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted(by_document[doc_id], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == tokens.encoding(vocabulary).encode(text or "", allowed_special="all") + [0]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert all(p.length == packing.SEQUENCE_TOKENS for p in pieces[1:])
    for held in by_sequence.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(q.length for q in held[:k]) for k in range(len(held))]
        assert sum(r.length for r in held) <= packing.SEQUENCE_TOKENS
    assert len(by_sequence) == -(-sum(r.length for r in rows) // packing.SEQUENCE_TOKENS)
    whole = packing.assemble(packed).agg(F.sum(F.length("ids"))).first()[0]
    assert whole == 4 * sum(r.length for r in rows)


@pytest.mark.parametrize("span", [(1, 2049), (300, 700), (600, 1000)])
def test_trades_never_open_sequences(span):
    lengths = np.random.default_rng(3).integers(*span, 600)
    home = packing.best_fit(lengths, 2048)
    before = home.max()
    packing.trade(lengths, home, 2048)
    assert home.max() <= before
    assert np.bincount(home, weights=lengths).max() <= 2048


def test_a_swap_empties_a_sequence():
    lengths = np.array([6, 3, 5, 5, 1])  # 6 3 | 5 5 | 1: nothing to gain; then a loose start
    home = np.array([0, 1, 1, 2, 2])
    packing.trade(lengths, home, 10)
    assert home.max() == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.document_pieces(docs, tokens.default_vocabulary()), 0).count() == 0


def test_groups_of_long_documents_stay_small(spark):
    docs = spark.createDataFrame([(k, "word " * 40_000) for k in range(40)], "doc_id long, text string")
    expected = packing.expected_pieces(docs)
    pieces = packing.document_pieces(docs, tokens.default_vocabulary())
    assert 0.8 * pieces.count() < expected < 1.6 * pieces.count()
    assert packing.expected_pieces(docs.limit(0)) == 0 == packing.pack(pieces.limit(0), 0).count()
