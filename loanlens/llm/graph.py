"""Connected components whose rounds are kept as compressed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanlens.llm.storage import stored
from loanlens.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the smallest node reachable."""
    return components.connected_components(links, keep=lambda df: stored(df, "components"))
