"""Streaming jobs reach the batch answer and survive a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from staylens.operators import interactions as inter
from staylens.operators.market import bookings_by_year
from staylens.sources import tables
from staylens.streaming import reviews as streams
from staylens.streaming.sinks import appended_rows, compact, latest_rows


def _deliver_in_chunks(spark, reviews, source, chunks):
    ordered = reviews.withColumn("_pos", F.monotonically_increasing_id()).repartitionByRange(chunks, "_pos") \
        .withColumn("_chunk", F.spark_partition_id()).cache()
    for k in range(chunks):
        yield lambda k=k: ordered.where(F.col("_chunk") == k).drop("_pos", "_chunk").coalesce(1) \
            .write.mode("append").parquet(source)


def _run(spark, reviews, work, start, chunks=4, stop_after=2):
    source = os.path.join(work, "source")
    writers = list(_deliver_in_chunks(spark, reviews, source, chunks))
    for phase in (writers[:stop_after], writers[stop_after:]):
        for write in phase:
            write()
        start(streams.review_stream(spark, source)).awaitTermination()


def test_visit_count_stream_equals_batch(spark, odd_dir, scratch_dir):
    reviews = tables.reviews(spark, odd_dir)
    keys = inter.listing_neighbourhood_join(tables.listings(spark, odd_dir),
                                            inter.neighbourhood_keys(tables.neighbourhoods(spark, odd_dir)))
    busy = inter.busy_listings(tables.listings(spark, odd_dir))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run(spark, reviews, scratch_dir, lambda s: streams.start_visit_counts(s, keys, out, ckpt, available_now=True, busy=busy))
    got = latest_rows(spark, out, streams.VISIT_KEYS).select(
        "reviewer_id", "reviewer_name", "neighbourhood_id", "neighbourhood", "count")
    want = inter.reviewer_visit_counts(inter.listing_review_join(keys, reviews))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_yearly_stream_counts_late_rows(spark, odd_dir, scratch_dir):
    reviews = tables.reviews(spark, odd_dir)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run(spark, reviews, scratch_dir, lambda s: streams.start_yearly_counts(s, out, ckpt, available_now=True, state_partitions=2),
         chunks=5, stop_after=3)
    got = {r["year"]: (r["reviews"], r["bookings"]) for r in latest_rows(spark, out, ["year"]).collect()}
    want = {r["year"]: (r["reviews"], r["bookings"]) for r in bookings_by_year(reviews).collect()}
    assert got == want
    snapshot = compact(spark, out, ["year"], os.path.join(scratch_dir, "snapshot"))
    assert {r["year"]: (r["reviews"], r["bookings"]) for r in snapshot.collect()} == want


def test_validation_stream_is_exactly_once(spark, odd_dir, scratch_dir):
    reviews = tables.reviews(spark, odd_dir)
    clean, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    ckpt = os.path.join(scratch_dir, "ckpt")
    _run(spark, reviews, scratch_dir,
         lambda s: streams.start_validation(s, clean, quarantine, ckpt, available_now=True))
    got = appended_rows(spark, clean)
    want = inter.complete_reviews(reviews).select("listing_id", "date", "reviewer_id", "reviewer_name")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() + appended_rows(spark, quarantine).count() == reviews.count()
