"""Streaming jobs over arriving reviews: visit counts, yearly counts, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.dates import parse_iso_date
from staylens.operators.ingest import split_complete
from staylens.operators.interactions import listing_review_join
from staylens.operators.market import BOOKINGS_PER_REVIEW
from staylens.session import checkpoint_root
from staylens.sources.tables import REVIEWS
from staylens.streaming.sinks import changelog_sink, write_batch

VISIT_KEYS = ["reviewer_id", "reviewer_name", "neighbourhood_id"]
YEAR_KEYS = ["year"]


def review_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Reviews arriving as Parquet files in ``source_dir``, oldest files first."""
    return (spark.readStream.schema(REVIEWS).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def visit_count_updates(reviews: DataFrame, listing_keys: DataFrame, busy: list[int] | None = None) -> DataFrame:
    """Running visit counts per (reviewer id, name, district) of a review stream.

    The stream is joined to the static listing-district table; counts are
    kept in the state store, so late and repeated reviews are counted like
    any other.  Reviews of ``busy`` listings are spread over several tasks.
    """
    joined = listing_review_join(listing_keys, reviews, busy)
    return (joined.groupBy("reviewer_id", "reviewer_name", "neighbourhood_id", "neighbourhood")
            .agg(F.count(F.lit(1)).alias("count")))


def yearly_updates(reviews: DataFrame, bookings_per_review: int = BOOKINGS_PER_REVIEW) -> DataFrame:
    """Running review and booking counts per year of valid review dates.

    State is one row per calendar year, so it stays small without a
    watermark, and reviews that arrive any number of days late still count.
    """
    years = reviews.select(F.year(parse_iso_date("date")).alias("year")).where(F.col("year").isNotNull())
    return (years.groupBy("year").agg(F.count(F.lit(1)).alias("reviews"))
            .withColumn("bookings", F.col("reviews") * bookings_per_review))


def _start(updates: DataFrame, sink, checkpoint_dir: str, available_now: bool,
           output_mode: str = "update", state_partitions: int | None = None) -> StreamingQuery:
    """Starts the query; ``state_partitions`` sizes the state store on a first start.

    The number of state partitions is fixed in the checkpoint by the first
    run and should follow the state's size, not the batch shuffle setting.
    The query takes its settings when it starts, so the session's own
    setting is restored right after.
    """
    writer = (updates.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if not state_partitions:
        return writer.start()
    conf = updates.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def start_visit_counts(reviews: DataFrame, listing_keys: DataFrame, output_dir: str, checkpoint_dir: str,
                       available_now: bool = False, state_partitions: int | None = None,
                       busy: list[int] | None = None) -> StreamingQuery:
    """Keeps the visit-count table in ``output_dir`` current; read it with ``latest_rows``.

    The static listing-district table is written once when the stream starts,
    so micro-batches join against it without scanning and joining the
    listing files again; a restart takes up changed listings.  ``busy`` names
    listings with a large share of the reviews (see ``busy_listings``).
    """
    checkpoint_root(listing_keys.sparkSession)
    listing_keys = listing_keys.checkpoint(eager=True)
    return _start(visit_count_updates(reviews, listing_keys, busy), changelog_sink(output_dir),
                  checkpoint_dir, available_now, state_partitions=state_partitions)


def start_yearly_counts(reviews: DataFrame, output_dir: str, checkpoint_dir: str,
                        available_now: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Keeps the yearly review and booking table in ``output_dir`` current.

    One state row per year: a handful of state partitions is plenty.
    """
    return _start(yearly_updates(reviews), changelog_sink(output_dir), checkpoint_dir, available_now,
                  state_partitions=state_partitions)


def validation_sink(clean_dir: str, quarantine_dir: str):
    """``foreachBatch`` function sending each row to the clean table or the quarantine."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean, rejected = split_complete(batch)
            write_batch(clean, clean_dir, batch_id)
            write_batch(rejected, quarantine_dir, batch_id)
        finally:
            batch.unpersist()
    return write


def start_validation(reviews: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint_dir: str,
                     available_now: bool = False) -> StreamingQuery:
    """Loads arriving reviews into a clean table and a quarantine, exactly once."""
    return _start(reviews, validation_sink(clean_dir, quarantine_dir), checkpoint_dir, available_now,
                  output_mode="append")


def start_deduplicated(reviews: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = False,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Writes every review once, by its id, however often and however late it is delivered; read it with ``appended_rows``.

    The state store remembers all ids for good, as no delay is too long; that
    is one small row per review, which RocksDB keeps on disk.
    """
    return _start(reviews.dropDuplicates(["id"]), changelog_sink(output_dir), checkpoint_dir, available_now,
                  output_mode="append", state_partitions=state_partitions)
