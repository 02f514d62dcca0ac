from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Docs


@pytest.fixture(scope="session")
def small_folder(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_corpus(small_folder: str) -> Docs:
    """Return sorted ``(doc_id, text)`` pairs from the documents table at the smallest scale factor."""
    rows = pq.read_table(f"{small_folder}/documents.parquet").to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in rows)
