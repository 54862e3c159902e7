from __future__ import annotations

import pytest


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the corpus directories that have unique IDs."""
    return request.getfixturevalue(request.param)
