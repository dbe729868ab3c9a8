import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lacuna.llm.tokenizing import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a reference encoder that calls the tokenizer directly and appends token ID 1."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
