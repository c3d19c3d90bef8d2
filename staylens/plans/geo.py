"""Map-grid and boundary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import geo as ops
from staylens.operators import markers
from staylens.operators.rankings import most_reviewed_listings
from staylens.sources import tables


def listing_geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per 0.01-degree cell."""
    return ops.geo_density(tables.listings(spark, data_dir), 0.01)


def availability_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean availability per 0.01-degree cell."""
    return ops.geo_availability(tables.listings(spark, data_dir), 0.01)


def most_reviewed_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the 1,000 most-reviewed listings per 0.05-degree cell."""
    return ops.geo_clusters(most_reviewed_listings(tables.listings(spark, data_dir), 1000), 0.05)


def price_nights_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price against minimum nights by room type."""
    return ops.price_nights_grid(tables.listings(spark, data_dir))


def neighbourhood_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """District boundary features as typed polygons."""
    return ops.boundaries(tables.neighbourhood_shapes(spark, data_dir))


def listing_boundary_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's district by its map position, next to the one it states."""
    return ops.boundary_match(tables.listing_positions(spark, data_dir), tables.neighbourhood_shapes(spark, data_dir))


def listing_price_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth heat map of listings and nightly prices on 0.01-degree cells."""
    return ops.price_surface(tables.listings(spark, data_dir))


def listing_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings clustered by distance for map zoom levels 10 to 16."""
    return markers.map_markers(tables.listings(spark, data_dir), markers.zoom_radii(range(10, 17)))
