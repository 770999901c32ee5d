"""Traced counts: their counts equal plain counts, and the captured graph,
reduced and pruned, links each result to exactly the lines holding its key."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from provflow.functions import text as tx
from provflow.operators.capture import lineage_pairs, traced_count
from provflow.operators.graph import prune_idle_maps, reduce_graph
from provflow.sources.notifications import notification_edges

# Made-up text lines: repeats, an empty line, a whitespace-only line, quotes,
# a line without tags and a key that contains '_out' and '_m_'.
LINES = [
    ("a.txt", 0, '#A b "#b" #c,'),
    ("a.txt", 14, "plain words only"),
    ("a.txt", 14, "plain words only"),
    ("a.txt", 31, ""),
    ("a.txt", 32, " \t "),
    ("b file é.txt", 0, '#a #A #"q" #x_out #k_m_1 \\#w'),
    ("b file é.txt", 30, "# lone hash and #a"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file string, offset long, line string")


def expected_keys(kind):
    seen, out = set(), []
    for f, o, line in LINES:
        if (f, o) in seen:
            continue
        seen.add((f, o))
        out.append((f, o, line))
    import re

    result = []
    for f, o, line in out:
        toks = re.findall(r"[^ \t\n\r\f]+", line)
        if kind == "hashtag":
            keys = [t.replace('"', "").replace("\\", "").lower() for t in toks if t.startswith("#")]
        else:
            if line == "":
                continue
            keys = [t.replace('"', "").replace("\\", "") for t in toks]
        result.append((f, o, keys))
    return result


@pytest.mark.parametrize("kind", ["hashtag", "word"])
@pytest.mark.parametrize("id_style", ["safe", "hadoop"])
def test_traced_count_lineage(spark, kind, id_style):
    capture = traced_count(lines_df(spark), kind, id_style=id_style, n_reducers=2)
    want_counts = Counter(k for _, _, keys in expected_keys(kind) for k in keys)
    got_counts = {r["key"]: r["n"] for r in capture.counts.collect()}
    assert got_counts == dict(want_counts)
    pairs = prune_idle_maps(reduce_graph(capture.edges))
    got = {(r["key"], r["file"], r["offset"]) for r in lineage_pairs(capture, pairs).collect()}
    want = {(k, f, o) for f, o, keys in expected_keys(kind) for k in keys}
    assert got == want


def test_edges_follow_the_path_shape(spark):
    capture = traced_count(lines_df(spark), "hashtag")
    edges = capture.edges.collect()
    used = [e for e in edges if e["edge_type"] == "used"]
    generated = [e for e in edges if e["edge_type"] == "wasGeneratedBy"]
    # One used edge per distinct line, even lines without tags.
    assert sum(1 for e in used if e["stage"] == "map") == 6
    assert all(e["src"].startswith("task_") for e in used if e["stage"] == "map")
    # Token ids count emitted tokens from 0.
    tok = sorted(e["src"] for e in generated if e["stage"] == "map" and e["src"].startswith("a.txt_0_"))
    # ("#A" and "#c,"; the quoted "#b" does not start with "#").
    assert tok == ["a.txt_0_out0", "a.txt_0_out1"]


def test_only_hashtags_are_shuffled(spark):
    capture = traced_count(lines_df(spark), "hashtag", call_numbers=True)
    for table in (capture.counts, capture.edges):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert "first(tags" in plan and "first(line" not in plan


def test_plain_counts_ignore_sanitizing(spark):
    df = lines_df(spark)
    tags = df.dropDuplicates(["file", "offset"]).select(F.explode(tx.hashtags("line", sanitized=False)).alias("t"))
    got = {r["t"] for r in tags.collect()}
    assert '#"q"' in got and "\\#w" not in got


def test_activity_nodes_cover_every_activity(spark, tmp_path):
    from provflow.plans.text import STAGE_FUNCTIONS
    from provflow.operators.capture import activity_nodes

    capture = traced_count(lines_df(spark), "hashtag")
    acts = capture.edges.select("activity", "stage").distinct()
    nodes = activity_nodes(acts, "activity", "f")
    assert nodes.count() == acts.select("activity").distinct().count()
    assert set(STAGE_FUNCTIONS) == {r["stage"] for r in acts.select("stage").distinct().collect()}
    row = nodes.first()
    assert row["node_type"] == "ACTIVITY" and row["attributes"] == {"function": "f"}


def test_kafka_records_map_to_raw_notifications(spark):
    from provflow.sources.connectors import kafka_records_to_raw

    # A made-up frame shaped like the Kafka source's rows.
    records = spark.createDataFrame(
        [(b"line", b'{"sourceId":"a","destId":"b","edgeType":"used","partition":"2"}', "lineage.capture", 2, 17, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    raw = kafka_records_to_raw(records)
    assert raw.columns == ["source", "kafka_partition", "position", "ts", "msg_key", "value"]
    edges = notification_edges(raw).collect()
    assert [(e["src"], e["dst"], e["partition"]) for e in edges] == [("a", "b", "2")]
