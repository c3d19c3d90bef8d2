"""Market jobs: cleaning, supply, demand and occupancy."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import comparables, demand
from staylens.operators import interactions as inter
from staylens.operators import market as ops
from staylens.operators import prices
from staylens.session import checkpoint_root
from staylens.sources import tables

log = logging.getLogger(__name__)


def clean_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail-file prices as numbers."""
    return ops.clean_listing_prices(tables.listing_details(spark, data_dir))


def clean_host_since_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host join dates as dates."""
    return ops.clean_host_since_dates(tables.listing_details(spark, data_dir))


def review_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review dates with year, month and year-month."""
    return ops.review_calendar_parts(tables.reviews(spark, data_dir))


def new_listings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply growth: listings by host join year."""
    return ops.new_listings_by_year(tables.listing_details(spark, data_dir))


def cumulative_listings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of listings by host join year."""
    return ops.cumulative_listings(ops.new_listings_by_year(tables.listing_details(spark, data_dir)))


def bookings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per year and the bookings they imply."""
    return ops.bookings_by_year(tables.reviews(spark, data_dir))


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per calendar month."""
    return ops.monthly_review_volume(tables.reviews(spark, data_dir))


def yearly_market_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly supply, demand and estimated occupancy of the whole market."""
    return ops.yearly_market_occupancy(tables.listing_details(spark, data_dir),
                                       tables.reviews(spark, data_dir))


def occupancy_by_neighbourhood_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly occupancy estimate per district."""
    return ops.occupancy_by_neighbourhood_year(tables.listing_details(spark, data_dir),
                                               tables.reviews(spark, data_dir))


def district_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean detail price per district and host join year."""
    return ops.district_price_trend(tables.listing_details(spark, data_dir))


def listing_price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimated nightly price for every listing; logs the error on held-out ones."""
    checkpoint_root(spark)
    predicted = prices.predict_prices(tables.listing_details(spark, data_dir)).checkpoint(eager=True)
    error = prices.held_out_error(predicted).first()
    log.info("held-out listings %s, mean absolute error %s, R squared %s", *error)
    return predicted


def district_income_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated income and occupancy per district and month, against the supply of the time."""
    return demand.district_income_by_month(tables.listing_details(spark, data_dir), tables.reviews(spark, data_dir))


def district_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reviews per district: a forecast for the last known year, next to the facts, and for the coming one."""
    checkpoint_root(spark)
    keys = inter.neighbourhood_keys(tables.neighbourhoods(spark, data_dir))
    visits = inter.listing_review_join(
        inter.listing_neighbourhood_join(tables.listings(spark, data_dir), keys), tables.reviews(spark, data_dir))
    forecasts = demand.forecast_demand(visits, keys, ("2019-06", "2020-06")).checkpoint(eager=True)
    error, last_year = demand.forecast_errors(forecasts)
    log.info("summed error of the forecast %s, of last year's value %s", error, last_year)
    print(f"summed error of the forecast: {error}; of last year's value: {last_year}")
    return forecasts


def price_by_nights_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed nightly price by minimum stay and room type."""
    return prices.price_by_nights_trend(tables.listings(spark, data_dir))


def listing_price_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest listings of the same kind for every listing, and their median price."""
    return comparables.price_comparables(tables.listing_details(spark, data_dir))
