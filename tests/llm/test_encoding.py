import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from firmlake.llm.encoding import WordCachingEncoder

PARTS = ["12", "x1", "don't", "a.", "Wort,", "é9", "漢字", "😀", "(b)", "...", "3.14", "end", "<|x|>"]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def made_up_text(rng):
    parts = [rng.choice(PARTS) + str(rng.randrange(1000)) * rng.randint(0, 1) for _ in range(rng.randint(0, 8))]
    text = "".join(p + rng.choice([" ", " ", "\n", "  ", "\n\n"][: rng.choice([3, 3, 5])]) for p in parts)
    return rng.choice(["", "", " ", "\n"]) + (text if rng.random() < 0.5 else text.rstrip())


def numbers(rng):
    return " ".join(str(rng.randrange(10**6)) for _ in range(rng.randint(1, 9)))


def test_ids_equal_encoding_whole_texts(tokenizer):
    rng = random.Random(10)
    batches = [[made_up_text(rng) for _ in range(20)] for _ in range(200)]
    # The empty piece comes last here, so that it is learned among the others.
    batches += [[numbers(rng) for _ in range(9)] + [rng.choice(["", "7\n"])] for _ in range(400)]
    for texts in batches:
        expected = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert WordCachingEncoder(tokenizer).encode(texts) == expected
