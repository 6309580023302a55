import numpy as np
import pytest
from latewatch.operators.components import connected_components
from latewatch.session import create_local_dataframe
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_handles_chain_star_and_duplicate_edges(
    spark, links_per_task
):
    chain = np.random.default_rng(0).permutation(100).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(200, 300)],
        (700, 700),
        (-3, -4),
        (-4, -3),
    ]
    expected = (
        [(node, 0) for node in range(1, 100)]
        + [(node, 200) for node in (500, *range(201, 300))]
        + [(-3, -4)]
    )
    assert_same_rows(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), links_per_task
        ),
        expected,
    )
