import pytest

from riskloom.llm.tokens import Vocabulary
from tests.llm.corpus import SKEWED_ID_ROWS, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def frequent_id_docs(spark):
    return documents(spark, SKEWED_ID_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()
