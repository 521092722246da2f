"""A local session for the corpus operators, and invented texts to try them on."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shopfloor-corpus-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shopfloor-corpus-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def invented_words(rng: random.Random, n: int, size: int = 400) -> list[str]:
    """Words made up for the tests."""
    return [f"w{rng.randrange(size)}{'é' if rng.random() < 0.05 else ''}" for _ in range(n)]


def components(ids, links) -> dict:
    """Smallest id reachable from each id, by plain union."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low
