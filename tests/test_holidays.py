from datetime import datetime

from latewatch.operators.holidays import default_calendar, with_purchase_calendar
from latewatch.queries import features
from latewatch.session import create_local_dataframe
from latewatch.sources.schemas import ORDERS
from tests.helpers import assert_same_rows, connect_duckdb
from tests.marketplace import order


def test_default_calendar_matches_marketplace_national_holidays(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql("""
        SELECT DISTINCT holiday_date FROM holiday_calendar
        WHERE holiday_state IS NULL AND year(holiday_date) IN (SELECT year(order_purchase_timestamp) FROM shop_orders)
        """)
    assert_same_rows(
        features.national_holidays(spark, sample_dir).select("holiday_date"),
        expected.fetchall(),
    )


def test_holidays_on_same_date_do_not_duplicate_orders(spark):
    # In 2000, Good Friday fell on 21 April, which is also a fixed-date holiday.
    purchase_times = {
        "double": datetime(2000, 4, 21, 23, 59),
        "plain": datetime(2000, 4, 22),
        "unknown": None,
    }
    orders = create_local_dataframe(
        spark,
        [order(order_id, bought=ts) for order_id, ts in purchase_times.items()],
        ORDERS.ddl,
    )
    flagged_df = with_purchase_calendar(orders, default_calendar(orders)).select(
        "order_id", "day_of_week", "is_holiday"
    )
    assert_same_rows(
        flagged_df,
        [("double", "Friday", 1), ("plain", "Saturday", 0), ("unknown", None, None)],
    )
