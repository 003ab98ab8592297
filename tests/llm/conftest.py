import pytest
from tokenizers import Tokenizer

from tillflow.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes a full text directly with ``tokenizers``."""
    tokenizer_cache = {}

    def encode(name: str, text: str | None) -> list[int]:
        if name not in tokenizer_cache:
            tokenizer_cache[name] = Tokenizer.from_file(resolve_tokenizer_path(name))
            tokenizer_cache[name].encode_special_tokens = True
        return tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids

    return encode
