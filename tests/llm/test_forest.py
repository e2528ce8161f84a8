"""Test that connected components are computed across multiple tasks, even for small graphs."""

from orderlake.llm import forest
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpus import classes_of, get_component_min_ids


def test_finds_complete_components_with_edges_split_across_tasks(spark, monkeypatch):
    edges = [(node, node + 1) for node in range(56) if node % 20 != 19]
    ids = [None if 20 <= node < 45 else 100 - node for node in range(60)]
    non_empty_tasks = spark.sparkContext.accumulator(0)
    original_stars = forest._stars

    def spy_on_stars(batches):
        batches = list(batches)
        non_empty_tasks.add(int(bool(batches)))
        return original_stars(iter(batches))

    monkeypatch.setattr(forest, "_stars", spy_on_stars)
    nodes = frame(spark, "node long, least_id long", [*enumerate(ids)])
    components = forest.find_connected_components(
        nodes, frame(spark, "src long, dst long", edges)
    )
    expected = enumerate(get_component_min_ids(ids, classes_of(len(ids), edges)))
    assert_rows(components.select("node", "component_id"), expected)
    assert non_empty_tasks.value > 1
