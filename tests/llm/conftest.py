import os

import pytest
from tokenizers import Tokenizer

from pulseloom.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
