"""The stored ad ranking: however the log is cut into batches, the ranks are the same."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import streams
from sluice.streaming import ad_ranking, jobs
from tests.compare import assert_same_rows, duckdb_frame

COLUMNS = ["dt", "area", "ad_id", "clicks", "rank"]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_one_trigger_matches_reference(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_rows(streams.daily_area_ads_stream(spark, folder), duckdb_frame(streams.DAILY_AREA_ADS_DUCKDB_SQL, folder))


def test_many_triggers_and_a_restart_give_the_same_ranks(spark, sf0001, scratch_dir):
    log = spark.read.parquet(f"{sf0001}/ad_log.parquet")
    log.repartition(5).write.parquet(f"{scratch_dir}/first/ad_log.parquet")
    blacklist = spark.read.parquet(f"{sf0001}/user_blacklist.parquet")

    def run():
        stream = jobs.table_stream(spark, f"{scratch_dir}/first", "ad_log", max_files=2)
        ad_ranking.start_ad_ranking(stream, blacklist, f"{scratch_dir}/ads", f"{scratch_dir}/checkpoint").awaitTermination()

    run()
    log.sample(0.2, seed=1).write.mode("append").parquet(f"{scratch_dir}/first/ad_log.parquet")  # read again later
    run()
    got = ad_ranking.latest_ranking(spark, f"{scratch_dir}/ads")
    assert_same_rows(got, duckdb_frame(streams.DAILY_AREA_ADS_DUCKDB_SQL, sf0001))
    assert spark.read.parquet(f"{scratch_dir}/ads/quarantine").count() > 0


def records(spark, rows):
    return spark.createDataFrame([("t", 0, i, None, v) for i, v in rows],
                                 "kafka_topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")


def test_a_batch_touches_only_its_days_and_areas_and_can_be_repeated(spark, scratch_dir):
    day, blacklist = 86_400_000, spark.createDataFrame([("bad",)], "user_id string")
    first = records(spark, [(1, "0 north c u 1"), (2, "0 north c u 1"), (3, "0 north c u 2"), (4, f"{day} south c u 9"), (5, "0 north c bad 2"), (6, "x")])
    second = records(spark, [(7, "0 north c u 2"), (8, "0 north c u 2")])
    ad_ranking.update_ranking(first, 0, blacklist, scratch_dir)
    for _ in range(2):  # the second time as after a failure
        ad_ranking.update_ranking(second, 1, blacklist, scratch_dir)
    got = {tuple(r) for r in ad_ranking.latest_ranking(spark, scratch_dir).select(COLUMNS).collect()}
    assert got == {("1970-01-01", "north", "2", 3, 1), ("1970-01-01", "north", "1", 2, 2), ("1970-01-02", "south", "9", 1, 1)}
    written = spark.read.parquet(f"{scratch_dir}/ranking").where("batch_id = 1")
    assert {r.dt.isoformat() if hasattr(r.dt, "isoformat") else r.dt for r in written.select("dt").distinct().collect()} == {"1970-01-01"}
    ad_ranking.update_ranking(records(spark, [(9, "")]), 2, blacklist, scratch_dir)
    assert ad_ranking.latest_ranking(spark, scratch_dir).agg(F.sum("clicks")).first()[0] == 6
