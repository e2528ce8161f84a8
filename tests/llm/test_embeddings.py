"""Test embedding clustering against a brute-force pairwise comparison."""

import numpy as np
import pytest

from orderlake.llm.embeddings import cluster_embeddings
from orderlake.llm.hnsw import NO_LINK, Graph
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpus import classes_of, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_with_cosine(cosine: float) -> list[float]:
    return [cosine, (1 - cosine**2) ** 0.5]


def test_hnsw_layers_shrink_and_range_search_returns_full_cluster():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1_500, 32))
    vectors[::5] = vectors[0] + 0.05 * rng.standard_normal((300, 32))
    graph = Graph.build(normalize_vectors(vectors))
    assert [len(layer) for layer in graph.layers] == [1_500, 93, 5, 1]
    assert (graph.layers[0] != NO_LINK).any(axis=1).all()
    ((_, neighbors),) = graph.within(normalize_vectors(vectors[5:6]), 0.93, beam=8)
    assert sorted(neighbors) == list(range(0, 1_500, 5))


@pytest.mark.usefixtures("as_if_large")
def test_cross_shard_search_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3_000, 48))
    vectors[1_000:2_000] = vectors[:1_000] + 0.37 * rng.standard_normal((1_000, 48))
    vectors[2_000:2_200] = vectors[2_000] + 0.1 * rng.standard_normal((200, 48))
    vectors[2_200:2_500] = vectors[2_001]
    labels = (np.arange(3_000) % 10 == 0).astype(int)
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    degrees = adjacency.sum(axis=1)
    components = np.array(classes_of(3_000, np.argwhere(adjacency).tolist()))

    rows = list(zip(range(3_000), vectors.tolist(), labels.tolist()))
    clustering = cluster_embeddings(
        frame(spark, SCHEMA, rows), shard_vectors=900, first_beam=1
    )
    result = clustering.vectors.toPandas().sort_values("vec_id")
    audits = clustering.audits.toPandas()
    assert (
        len(audits) == 7
        and (audits["recall"] >= 0.98).all()
        and audits["beam"].max() > 1
    )
    assert (result["n_links"] <= degrees).all()
    assert result["n_links"][:2_000].sum() > 0.95 * degrees[:2_000].sum() > 500
    assert list(result["n_links"][2_000:]) == list(degrees[2_000:])
    assert (components[result["component_id"]] == components).all()
    assert (result["component_id"] == components).mean() > 0.98
    assert (result["kept"] == (result["component_id"] == result["vec_id"])).all()


def test_handles_edge_case_embeddings(spark):
    # Each case is (input row, expected n_links, expected component_id).
    cases = [
        ((1, [1.0, 0.0], 0), 3, 1),
        ((1, [1.0, 0.0], 0), 3, 1),
        ((None, [1e300, 0.0], 0), 3, 1),
        ((2, make_vector_with_cosine(0.93 + 1e-12), 0), 4, 1),
        ((3, make_vector_with_cosine(0.93 - 1e-12), 0), 1, 1),
        ((4, [1.0, 0.0], 1), 0, 4),
        ((5, [1.0, 0.0, 0.0], 0), 0, 5),
        ((6, [1e-300], 0), 1, 6),
        ((7, [2.0], 0), 1, 6),
        ((8, [-2.0], 0), 0, 8),
        ((None, None, None), 0, None),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    singletons = [(vector, 0) for vector in invalid_vectors] + [([1.0, 0.0], None)]
    cases += [
        ((vec_id, *row), 0, vec_id) for vec_id, row in enumerate(singletons * 2, 10)
    ]
    embeddings = with_clashing_columns(
        frame(spark, SCHEMA, [row for row, _, _ in cases])
    )
    expected = [
        (row[0], n, component, component is not None and row[0] == component)
        for row, n, component in cases
    ]
    assert_rows(cluster_embeddings(embeddings).vectors, expected)


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    first = [1.0, 0.0]
    second = np.float32(make_vector_with_cosine(0.93)).tolist()
    cosine = float(second[0] / np.linalg.norm(second))
    rows = [
        (1, first, 0),
        (2, second, 0),
        (3, [-3e38, -3e38], 0),
        (4, [-1e-45, -1e-45], 0),
    ]
    embeddings = frame(spark, SCHEMA.replace("double", "float"), rows)
    for margin, n_links in ((-1e-12, 1), (1e-12, 0)):
        result = cluster_embeddings(embeddings, cosine + margin).vectors.select(
            "vec_id", "n_links"
        )
        assert_rows(result, [(1, n_links), (2, n_links), (3, 1), (4, 1)])


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(frame(spark, SCHEMA, [])).vectors.collect() == []
