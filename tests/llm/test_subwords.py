"""Ids and texts against the SentencePiece library itself."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from firmlake.llm.subwords import BacktrackingEncoder, encoded_documents
from tests.llm.corpus import odd_documents, words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    return BacktrackingEncoder(MODEL)


def test_equals_the_library_on_made_up_texts(encoder):
    rng = random.Random(11)
    pieces = [p.replace("▁", " ") for p in encoder.ids]
    marks = [" ", "  ", "\n", "\t", "\r\n", "▁", "\0", "é", "漢", "😀", " ", "..", "aaa", "0", "   "]
    texts = ["".join(rng.choice(rng.choice([pieces, marks])) for _ in range(rng.randrange(9))) for _ in range(20_000)]
    texts += [words(rng, 300), "".join(rng.choices("abeht", k=3000))]
    library = SentencePieceProcessor(model_file=MODEL)
    ids = [encoder.encode(text).tolist() for text in texts]
    assert ids == library.encode(texts)
    assert encoder.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("text", ["a" * 200_000, " " * 100_001, "the" * 50_000, "漢" * 50_000, "\n" * 50_000])
def test_long_texts_without_breaks(encoder, text):
    assert encoder.encode(text).tolist() == encoder.library.encode(text)


def test_steps_back_from_the_longest_piece(encoder):
    """Some words don't begin with their longest piece."""
    longest_first = 0
    for piece in list(encoder.ids)[3000:6000]:
        word = piece + "ing"
        found = encoder.pieces(word)
        assert found == encoder.merged(word)
        longest = max((p for p in (word[:n] for n in range(1, len(word) + 1)) if p in encoder.ids), key=len, default=word[0])
        longest_first += found[0] == longest
    assert longest_first < 3000


def test_odd_documents(spark, encoder):
    rows = encoded_documents(odd_documents(spark), MODEL).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents(spark).collect()}
    assert len(rows) == 12
    for row in rows:
        assert row["ids"] == encoder.library.encode(texts[row["doc_id"]])
        assert row["decoded"] == encoder.library.decode(row["ids"])
    assert encoded_documents(odd_documents(spark).limit(0), MODEL).count() == 0
