"""Token ids of the packing operator against the tokenizers library, on made-up texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tarmac.llm.packing import load_tokenizer_ranks, token_encoder

SPACES = " " * 1_000_000
PARTS = ["word", " word", "it's", "'S", " 12", "³", "ß", "中文", " \n", "\t", "  ", " ", "　", "?!", "<|endoftext|>", "é", "é", "🙂", "\x00", "-", "_"]


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    return token_encoder(load_tokenizer_ranks(f"{folder}/byte_bpe_50k.tiktoken")), lambda text: library.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_library(encoders):
    encode, expected = encoders
    rng = random.Random(5)
    for _ in range(1000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(30)))
        assert encode(text) == expected(text), text


@pytest.mark.parametrize("text", [SPACES, f"a {SPACES}b's<|endoftext|> ß{SPACES}<|endoftext|>"], ids=["spaces", "mixed"])
def test_very_long_runs_of_white_space(encoders, text):
    encode, expected = encoders
    assert encode(text) == expected(text)
