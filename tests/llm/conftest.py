import pytest

from barframe.llm.queries import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture(scope="session")
def piece_model():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer():
    return get_tokenizer_path(WORD_TOKENIZER)
