import pytest
import tokenizers

from foldsmith.llm.jobs import WORD_TOKENIZER
from foldsmith.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that encodes a full text to reference token IDs with the `tokenizers` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.source)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
