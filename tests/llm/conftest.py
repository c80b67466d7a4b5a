from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def rows(request: pytest.FixtureRequest) -> list[tuple]:
    """Parametrize over edge-case (id, text) rows (nulls, duplicates, long text) and empty input."""
    return request.param


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))
