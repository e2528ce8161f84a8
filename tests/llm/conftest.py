import pytest

from orderlake.llm import texts


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch) -> None:
    """Lower the chunk size so small corpora cover multiple chunks and texts larger than a chunk."""
    monkeypatch.setattr(texts, "CHUNK_BYTES", 20_000)


@pytest.fixture(scope="session")
def sample_corpus(medium_shop) -> str:
    return medium_shop
