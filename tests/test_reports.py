import numpy as np
import pytest

from latewatch.operators import reports
from latewatch.session import create_local_dataframe
from latewatch.sources.schemas import ORDERS
from tests.marketplace import order


@pytest.mark.parametrize(
    ("transits", "filled_bins", "extent"),
    [
        (
            [0, 0.1, 0.3 - 1 / 86400, 0.3, 0.7, 5],
            {1: 1, 2: 1, 3: 1, 4: 1, 8: 1, 50: 1},
            (0, 5),
        ),
        ([2, 2], {26: 2}, (1.5, 2.5)),
        ([0, 1_250_000, 2_500_000], {1: 1, 26: 1, 50: 1}, (0, 2_500_000)),
    ],
    ids=["on the edges", "all equal", "millennia"],
)
def test_histogram_bins(spark, transits, filled_bins, extent):
    orders = create_local_dataframe(
        spark, [order("o", transit=days) for days in transits], ORDERS.ddl
    )
    bins = reports.delay_histogram(orders).orderBy("bin").collect()
    assert {row.bin: row.orders for row in bins if row.orders} == filled_bins
    assert (len(bins), bins[0].lo, bins[-1].hi) == (50, *extent)
