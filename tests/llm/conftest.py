"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import linking


@pytest.fixture
def group_sizes(monkeypatch):
    """Return a list that records the largest candidate group size on each call to ``_link_blocks``."""
    max_sizes = []
    original_link_blocks = linking._link_blocks

    def link_blocks_spy(memberships_df, *args):
        max_sizes.append(
            memberships_df.groupBy("group").count().agg(F.max("count")).first()[0]
        )
        return original_link_blocks(memberships_df, *args)

    monkeypatch.setattr(linking, "_link_blocks", link_blocks_spy)
    return max_sizes
