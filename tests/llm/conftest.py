"""Fixtures that build document and page DataFrames with extra columns to test name collisions."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, DOCUMENTS, PAGES


def _add_extra_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


@pytest.fixture
def documents(frame):
    """Build a documents DataFrame from row dicts or texts, using a text's index as its `doc_id`."""

    def build(items):
        rows = [
            item if isinstance(item, dict) else {"doc_id": n, "text": item}
            for n, item in enumerate(items)
        ]
        return _add_extra_columns(frame(DOCUMENTS, rows))

    return build


@pytest.fixture
def pages(frame):
    return lambda rows: _add_extra_columns(frame(PAGES, rows))
