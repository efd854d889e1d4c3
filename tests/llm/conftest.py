import pytest

from aislewise.llm.corpus import Corpus


@pytest.fixture(scope="session")
def corpus(spark, sample_shop) -> Corpus:
    return Corpus(spark, sample_shop)
