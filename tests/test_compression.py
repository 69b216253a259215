"""Tests for the on-disk size of scratch tables and logs."""

from instep.files import materialize, materialize_measured
from instep.sinks.logs import Log, Table
from tests.support import sum_stage_metric


def test_hex_ids_compress_below_70_percent_of_raw_size(spark, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS local_id"
    )
    log = Log(spark, str(tmp_path), Table("ids", "local_id STRING"))
    for write in (materialize, materialize_measured, lambda df: log.append(0, df)):
        assert (
            0
            < sum_stage_metric(spark, lambda: write(ids_df), "outputBytes")
            < 0.7 * 32 * 20_000
        )
