from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from courselens.llm.bpe import BpeCodec
from courselens.llm.queries import default_tokenizer
from tests.llm.corpus import documents, generate_text


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(default_tokenizer()))


@pytest.fixture(scope="session")
def codec(spark) -> BpeCodec:
    return BpeCodec.compile(
        documents(spark, enumerate([generate_text(1, 5_000)])),
        default_tokenizer(),
        lexicon_words=300,
    )
