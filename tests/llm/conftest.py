import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_tables) -> list[str]:
    """Return a few hundred texts with duplicates, low-quality content, secrets and licences."""
    return pq.read_table(f"{sample_tables}/documents.parquet")["text"].to_pylist()
