"""The delivery and versioning writers: what is written reads back unchanged."""

import tempfile
from streamscope.plans import exports, streams


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_line_protocol_text_round_trip(spark, sf001):
    lines = streams.line_protocol_export(spark, sf001)
    out = tempfile.mkdtemp(prefix="lines-") + "/lp"
    streams.write_line_protocol(lines, out)
    same(spark.read.text(out).withColumnRenamed("value", "line"), lines.select("line"))


def test_outbox_and_metric_items_are_partitioned(spark, sf001):
    outbox = exports.report_outbox(spark, sf001)
    out = tempfile.mkdtemp(prefix="outbox-") + "/o"
    exports.write_outbox(outbox, out)
    back = spark.read.json(out)
    same(back.select("channel", "payload"), outbox)
    assert {r.channel for r in back.select("channel").distinct().collect()} == {"opt", "spc", "stream", "vod"}
    items = exports.metric_export_vod(spark, sf001)
    out = tempfile.mkdtemp(prefix="items-") + "/i"
    exports.write_metric_items(items, out)
    back = spark.read.json(out).select("destination", "host", "key", "value")
    same(back, items)


def new(name):
    return tempfile.mkdtemp(prefix="job-") + "/" + name
