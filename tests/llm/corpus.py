"""Small test corpora and related helpers. All texts are synthetic."""

import os
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import frame

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    bag cell component_id count digest fingerprint ids key matches node offset original part
    payload row score side signature size start toxic training vector verdict _salt
""".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ß 语".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random pseudo-words in sentences of about ten words."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


LONG_TEXT = generate_text(40_000, seed=0)

# Null, empty and very long texts, ties, duplicate rows, duplicate IDs and null IDs.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉTÉ été Two  words\x00 \U0001f600. It's <|endoftext|>,  3.5\n\n"),
    (6, LONG_TEXT),
    (7, generate_text(60, seed=1)),
    (7, generate_text(60, seed=1)),
    (7, generate_text(70, seed=2)),
    (8, generate_text(60, seed=1).upper()),
    (-9, "x" * 3_000),
    (2**62, "the " * 500),
    (None, generate_text(30, seed=3)),
    (None, None),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` rows, with ``CLASHING_COLUMNS`` added."""
    docs = frame(spark, "doc_id long, text string", rows)
    return with_clashing_columns(docs.repartition(num_partitions))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def classes_of(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return [find(node) for node in range(num_nodes)]


def get_component_min_ids(
    ids: list[int | None], components: list[int]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's component, or None if all are null."""
    min_ids: dict[int, int] = {}
    for row_id, component in zip(ids, components):
        if row_id is not None:
            min_ids[component] = min(row_id, min_ids.get(component, row_id))
    return [min_ids.get(component) for component in components]
