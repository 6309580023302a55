"""Detection of statistically significant spatial clusters of late deliveries, independent of state borders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.numbers import finite_or_null
from latewatch.operators.components import connected_components
from latewatch.operators.joins import join_lookup
from latewatch.operators.orders import LABEL
from latewatch.operators.places import ZIP, build_zip_centroids
from latewatch.operators.ranking import with_row_numbers
from latewatch.operators.reports import order_count
from latewatch.operators.spatial import SiteGrid
from latewatch.session import run_concurrently
from latewatch.sources.scratch import materialize

COORDINATE_COLUMNS = ["lat", "lng"]
COUNT_COLUMNS = ("orders", "late_orders")


def late_delivery_hotspots(
    outcomes: DataFrame,
    geolocation: DataFrame,
    radius_km: float = 50.0,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Z-test the area around each geocoded ZIP prefix against the overall late rate and cluster the significant ones.

    A prefix's area consists of all prefixes within `radius_km`. Each connected component of neighbouring
    significant prefixes is one hotspot, identified by its smallest prefix and ranked by its members' late orders.
    """
    by_prefix = outcomes.groupBy(F.col("customer_zip_code_prefix").alias(ZIP))
    centroids = (
        build_zip_centroids(geolocation)
        .select(
            ZIP,
            *[finite_or_null(f"zip_{axis}").alias(axis) for axis in COORDINATE_COLUMNS],
        )
        .dropna()
    )
    prefix_stats = by_prefix.agg(order_count(), F.sum(LABEL).alias("late_orders")).join(
        centroids, ZIP
    )
    prefix_stats = materialize(prefix_stats, "prefix-outcomes")
    sites = prefix_stats.groupBy(*COORDINATE_COLUMNS).agg(
        F.min(ZIP).alias("node"), *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )

    def sum_within_radius(count_col: str, output_col: str) -> DataFrame:
        sums_df = SiteGrid.build(sites, weight=count_col).count_within(
            sites, [radius_km]
        )
        return sums_df.select(*COORDINATE_COLUMNS, F.col("within")[0].alias(output_col))

    area_orders, area_late, (late_rate,) = run_concurrently(
        outcomes.sparkSession,
        partial(sum_within_radius, "orders", "area_orders"),
        partial(sum_within_radius, "late_orders", "area_late"),
        prefix_stats.agg(F.sum("late_orders") / F.sum("orders")).first,
    )
    expected_late = F.col("area_orders") * F.lit(late_rate).cast("double")
    z_score = F.try_divide(
        F.col("area_late") - expected_late,
        F.sqrt(expected_late * (1 - F.lit(late_rate).cast("double"))),
    )
    areas = (
        sites.drop(*COUNT_COLUMNS)
        .join(area_orders, COORDINATE_COLUMNS)
        .join(area_late, COORDINATE_COLUMNS)
        .withColumn("z_score", z_score)
    )
    areas = materialize(areas, "prefix-areas")

    is_significant = F.col("z_score") >= min_z_score
    hotspot_grid = SiteGrid.build(
        areas.filter(is_significant).select("node", *COORDINATE_COLUMNS, "area_orders"),
        weight="area_orders",
    )
    components = connected_components(
        materialize(hotspot_grid.links_within(radius_km, "node"), "hot-neighbours")
    )
    labeled_areas = areas.join(components, "node", "left").withColumn(
        "hotspot_id", F.when(is_significant, F.coalesce("root", "node"))
    )
    labeled_prefixes = materialize(
        join_lookup(
            prefix_stats,
            materialize(labeled_areas, "hot-areas"),
            COORDINATE_COLUMNS,
            ZIP,
        ),
        "placed-prefixes",
    )

    hotspots = (
        labeled_prefixes.dropna(subset="hotspot_id")
        .groupBy("hotspot_id")
        .agg(F.sum("late_orders").alias("late"))
    )
    ranks = with_row_numbers(hotspots, [F.desc("late"), "hotspot_id"])
    ranks = ranks.select(
        "hotspot_id", F.col("position").cast("int").alias("hotspot_rank")
    )
    ranked_df = join_lookup(labeled_prefixes, ranks, ["hotspot_id"], spread_by=ZIP)
    return ranked_df.select(
        ZIP,
        *COUNT_COLUMNS,
        "area_orders",
        "area_late",
        "z_score",
        "hotspot_id",
        "hotspot_rank",
    )
