import pytest

from creditloom.llm import presets
from creditloom.llm.bpe import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return presets.load_multilingual_tokenizer()
