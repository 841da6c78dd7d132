"""The feed stream gives the batch result for any order of arrival, after a restart and after a replay."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.sql_check import assert_same_rows
from velocast.plans.feed import FEED_REJECT_COUNTS_SQL, HOURS_UPSERT_SQL
from velocast.sources.feed import reject_counts
from velocast.sources.tables import demand_hours, feed_lines, stations
from velocast.streaming.feed_upsert import FeedUpsert, current_table, quarantine, run_feed_upsert


def test_feed_stream_does_not_depend_on_arrival(spark, sf0001, tmp_path):
    lines, hours, places = (read(spark, sf0001) for read in (feed_lines, demand_hours, stations))
    source, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    middle = lines.agg(F.percentile_approx(F.col("received_at").cast("timestamp"), 0.5).cast("timestamp_ntz")).first()[0]
    early = F.col("received_at") < F.lit(middle)
    # The later half arrives first; the stream then stops and is started again.
    lines.where(~early).repartition(3).write.parquet(f"{source}/a")
    run_feed_upsert(spark, f"{source}/*", hours, places, out, files_per_batch=2)
    lines.where(early).repartition(3).write.parquet(f"{source}/b")
    table = run_feed_upsert(spark, f"{source}/*", hours, places, out, files_per_batch=2)
    assert_same_rows(table, HOURS_UPSERT_SQL, sf0001)
    FeedUpsert(out, places)(lines, 0)
    assert_same_rows(current_table(spark, hours, out), HOURS_UPSERT_SQL, sf0001)
    assert_same_rows(reject_counts(quarantine(spark, out)), FEED_REJECT_COUNTS_SQL, sf0001)
