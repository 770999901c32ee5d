"""Texts that only look like JSON, keys with unusual line ends, offsets of log lines.  All input is made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from provflow.functions.ids import result_key
from provflow.sources.notifications import accepted_notifications, parse_value, read_notification_log

EDGE = '{"sourceId":"a","destId":"b","edgeType":"used","partition":"0"}'


def test_only_one_whole_object_is_accepted(spark):
    bad = [EDGE + "] junk", EDGE + "," + EDGE, EDGE.replace('"', "'"), "[" + EDGE + "]", EDGE[:-3], "5"]
    rows = spark.createDataFrame([(t,) for t in [EDGE, f" {EDGE} ", *bad]], "value string")
    got = [r.j.sourceId if r.j else None for r in rows.select(parse_value(F.col("value")).alias("j")).collect()]
    assert got == ["a", "a"] + [None] * len(bad)


def test_keys_keep_unusual_line_ends(spark):
    keys = ["#x\x85", "#a\u2028b", "#c\u2029"]
    rows = spark.createDataFrame([("out_attempt_1_r_000000_0_" + k,) for k in keys], "id string")
    assert [r.k for r in rows.select(result_key(F.col("id"), "1").alias("k")).collect()] == keys


def test_equal_log_lines_all_stay(spark, tmp_path):
    (tmp_path / "log.jsonl").write_text((EDGE + "\n") * 10)
    assert accepted_notifications(read_notification_log(spark, str(tmp_path))).count() == 10
