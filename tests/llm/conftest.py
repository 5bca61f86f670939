import pytest


@pytest.fixture(params=["usual_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize over standard, edge-case (nulls, duplicates, huge texts, column name conflicts) and empty corpora."""
    return request.getfixturevalue(request.param)
