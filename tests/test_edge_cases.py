"""Hand-built inputs for the rules that are easy to get wrong. All rows are made up."""

from datetime import datetime, timedelta, timezone


from streamscope.plans import brands, edits, fleet, groups, status, streams
from streamscope.sources.tables import SCHEMAS

UTC = timezone.utc
AS_OF = datetime(2024, 6, 3, 2, 0, 30, tzinfo=UTC)


def at(minute: int, second: int = 0) -> datetime:
    return datetime(2024, 6, 3, 2, 0, 0, tzinfo=UTC) + timedelta(minutes=minute, seconds=second)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def members(spark, rows):
    return frame(spark, "group_members", rows)


def prt_rows(spark, per_minute_values, server="s1-n1", brand="all"):
    rows = []
    for m, v in per_minute_values:
        rows.append((at(m, 10), server, brand, v, v))
    return frame(spark, "prt_server_stat", rows)


EMPTY_LIVE = []


def test_peak_is_third_highest_with_repeats(spark):
    gm = members(spark, [("g", "prt", "s1")])
    prt = prt_rows(spark, [(-4, 9), (-3, 9), (-2, 7), (-1, 5)])
    live = frame(spark, "live_tracker_stat", EMPTY_LIVE)
    row = groups.resource_group_report_of(gm, prt, live, AS_OF).collect()[0]
    assert row.edge_users == 7


def test_fewer_than_three_minutes_gives_zero(spark):
    gm = members(spark, [("g", "prt", "s1"), ("empty", None, None)])
    prt = prt_rows(spark, [(-2, 9), (-1, 8)])
    live = frame(spark, "live_tracker_stat", EMPTY_LIVE)
    got = {r.group_name: r for r in groups.resource_group_report_of(gm, prt, live, AS_OF).collect()}
    assert got["g"].edge_users == 0 and got["empty"].edge_users == 0 and got["empty"].edge_gbps == 0.0


def test_overlapping_member_ids_count_a_server_once(spark):
    gm = members(spark, [("g", "prt", "s1"), ("g", "prt", " s10 "), ("g", "prt", "   ")])
    prt = prt_rows(spark, [(-4, 9), (-3, 8), (-2, 7), (-1, 6)], server="s10-n1")
    live = frame(spark, "live_tracker_stat", EMPTY_LIVE)
    row = groups.resource_group_report_of(gm, prt, live, AS_OF).collect()[0]
    assert row.edge_users == 7
    m = groups.group_member_map(gm, prt, live).collect()
    assert [(r.server_id, r.matched_members) for r in m] == [("s10-n1", 2)]


def test_first_sample_of_minute_ties_go_to_larger(spark):
    rows = [
        (at(0, 5), "pm", "a", "PROD", "all", "BOX", 10, None),
        (at(0, 5), "pm", "a", "PROD", "all", "BOX", 30, 4),
        (at(0, 1), "pm", "a", "PROD", "all", "BOX", None, 2),
        (at(0, 9), "pm", "a", "PROD", "all", "BOX", 50, 1),
        (at(0, 9), "pm", "a", "PROD", "all", "BOX", 50, 1),
    ]
    got = fleet.server_minute_first_of(frame(spark, "vod_server_stat", rows)).collect()
    assert [(r.out_bw_bps, r.online_user_count) for r in got] == [(30, 2)]


def test_vod_gap_zeroes_but_edge_skips(spark):
    minutes_with_data = [m for m in range(-10, 1) if m != -5]
    vod = frame(spark, "vod_server_stat", [
        (at(m, 40 if m == -10 else 10), "pm", "a", "PROD", "all", "BOX", 100 + m, 10) for m in minutes_with_data])
    trk = frame(spark, "vod_tracker_stat", [])
    got = {r.metric: r.value for r in fleet.vod_report_of(vod, trk, AS_OF).collect()}
    assert got["pm_users"] == 0.0 and got["mrt_users"] == 0.0 and len(got) == 9
    full = frame(spark, "vod_server_stat", [
        (at(m, 40 if m == -10 else 10), "pm", "a", "PROD", "all", "BOX", 100 + m, 10 + m) for m in range(-10, 1)])
    got = {r.metric: r.value for r in fleet.vod_report_of(full, trk, AS_OF).collect()}
    assert got["pm_users"] == 8.0


def test_brand_value_is_latest_of_top_three(spark):
    b = frame(spark, "brands", [("opt", "Alpha", "r1"), ("spc", "Alpha", "r9"), ("spc", "Beta", "r10")])
    pts = [(at(-4), "r1", 5.0, 5.0), (at(-3), "r1", 7.0, 7.0), (at(-2), "r1", 1.0, 1.0), (at(-1), "r1", 9.0, 9.0),
           (at(-1), "r10", 2.0 ** 31, 3.0), (at(-1), "r10", 2.0 ** 31, 3.0)]
    agg = frame(spark, "aggregated_bandwidth_users", pts)
    got = {r.brand: r for r in brands.brand_report_of(b, agg, AS_OF).collect()}
    assert got["Alpha"].users == 9 and got["Alpha"].business_unit == "opt" and got["Alpha"].release_id == "r1"
    # r1 is a prefix of r10: Alpha's bandwidth also sees the r10 series.
    assert got["Alpha"].bandwidth_gbps == 2.0
    assert got["Beta"].users == 3 and got["Beta"].bandwidth_gbps == 2.0


def _listing(spark, items_json):
    body = '{"status": "ok", "result": [' + ",".join(items_json) + "]}"
    # Listing 2 is a made-up error page in place of a catalogue.
    return frame(spark, "source_listings", [(1, at(0), body), (2, at(1), "<html>not json</html>")])


def _snapshot(spark, elements):
    body = '{"code": 0, "data": [' + ",".join(elements) + "]}"
    # Snapshot 8 is a made-up truncated body, as a poll cut off in transit would leave it.
    return frame(spark, "status_snapshots", [(7, "feed-a", at(0, 42), body), (8, "feed-a", at(1), '{"code": 0, "da')])


def test_status_quarantine_null_versus_missing(spark):
    els = [
        "null", '"just text"',
        '{"streamResponse": {"streamId": "s1"}, "streamStatus": {"masterStreamStatus": {"status": 0, "parameters": null}}}',
        '{"streamResponse": {"streamId": "s2", "source": "  "}, "streamStatus": {"masterStreamStatus": {"status": 0, "bw": "12.5"}}}',
        '{"streamResponse": {"streamId": "s3"}, "streamStatus": {"masterStreamStatus": {"status": 1, '
        '"parameters": {"brt_client": {"avg_packet_rtt": 12345}}}, "transcodeStreamStatus": {"status": 0, '
        '"parameters": {"last_heartbeat_us_time": "2024-06-03 02:00:05"}}}}',
    ]
    snaps = _snapshot(spark, els)
    q = {(r.snapshot_id, r.element): r.reason for r in status.status_quarantine_of(snaps).collect()}
    assert q == {(7, 0): "null_element", (7, 1): "not_object", (7, 2): "null_parameters", (8, None): "bad_body"}
    flat = {r.stream_id: r for r in status.status_flatten_of(snaps).collect()}
    assert set(flat) == {"s2", "s3"}
    assert flat["s2"].source == "null" and flat["s2"].master_bandwidth == 12.5 and flat["s2"].avg_rtt is None
    assert flat["s2"].master_status and not flat["s2"].fwd_status
    assert flat["s3"].avg_rtt == 12.35 and flat["s3"].forward_heartbeat_time == "2024-06-03T02:00:05Z"
    assert flat["s3"].time == datetime(2024, 6, 3, 2, 0)
    counts = {r.snapshot_id: (r.processed, r.written, r.rejected) for r in status.ingest_run_counts_of(snaps).collect()}
    assert counts == {7: (5, 2, 3), 8: (0, 0, 1)}


def test_line_protocol_escapes_tags_and_quotes_strings(spark):
    pts = spark.createDataFrame(
        [(datetime(2024, 6, 3, 0, 1, tzinfo=UTC), "a b,c=d", "", "m1", "f1", 'x"y', None, "200", None, True, False,
          1.5, None, None, None, None, None, None, None, None, None)],
        "time timestamp, stream_id string, source string, master_server_id string, forward_server_id string, "
        "video_codec string, audio_codec string, master_status_code string, forward_heartbeat_time string, "
        "master_status boolean, fwd_status boolean, master_bandwidth double, fwd_bandwidth double, avg_rtt double, "
        "drop_block_count double, recv_block_count double, video_width double, video_height double, "
        "video_bitrate double, audio_channel double, audio_sample_rate double")
    line = streams.line_protocol_of(pts).collect()[0].line
    assert line == ('stream_status,stream_id=a\\ b\\,c\\=d,master_server_id=m1,forward_server_id=f1 '
                    'video_codec="x\\"y",master_status_code="200",master_status=t,fwd_status=f,master_bandwidth=1.5 '
                    '1717372860000000000')


def _changes(spark, rows):
    full = [(seq, at(0), "op-1", form, action, scope, name, value) for seq, form, action, scope, name, value in rows]
    return frame(spark, "change_requests", full)


def test_member_added_twice_then_exists(spark):
    gm = members(spark, [("g", "prt", "s1")])
    ch = _changes(spark, [(1, "member", "add", "g", "prt", " s2 "), (2, "member", "add", "g", "prt", "s2"),
                          (3, "member", "add", "g", "prt", "   "), (4, "member", "delete", "g", "prt", "s1"),
                          (5, "member", "delete", "g", "prt", "s1"), (6, "member", "add", "nope", "prt", "s3"),
                          (6, "member", "add", "nope", "prt", "s3")])
    out, table = edits.member_changes(gm, ch)
    got = {r.seq: r.outcome for r in out.collect()}
    assert got == {1: "added", 2: "exists", 3: "invalid", 4: "deleted", 5: "missing", 6: "invalid"}
    assert sorted((r.group_name, r.role, r.server_id) for r in table.collect()) == [("g", "prt", "s2")]


def test_host_lines_and_shared_ip_deletes(spark):
    hosts = frame(spark, "hosts", [(2, "mon", "10.0.0.1", "h2", "h2", None, None),
                                   (1, "mon", "10.0.0.1", "h1", "h1", None, None)])
    ch = _changes(spark, [(1, "hostname", "rename", "mon", None, "10.0.0.1,a,b"),
                          (2, "hostname", "rename", "mon", None, " 10.0.0.1 , new "),
                          (3, "host_delete", "delete", "mon", None, "10.0.0.1"),
                          (4, "host_delete", "delete", "mon", None, "10.0.0.1"),
                          (5, "host_delete", "delete", "mon", None, "10.0.0.1"),
                          (6, "host_delete", "delete", "mon", None, "  ")])
    val = {r.seq: (r.status, r.ip, r.hostname, r.error) for r in edits.validated_host_requests(ch).collect()}
    assert val[1] == ("invalid", None, None, "Invalid format in line '10.0.0.1,a,b'. Expected 'IP,hostname'.")
    assert val[2] == ("valid", "10.0.0.1", "new", None)
    renamed = {r.hostid: r.host for r in edits.renamed_hosts(hosts, ch).collect()}
    assert renamed == {1: "new", 2: "h2"}
    out, left = edits.host_deletions(hosts, ch)
    assert {r.seq: (r.hostid, r.outcome) for r in out.collect()} == {3: (1, "deleted"), 4: (2, "deleted"), 5: (None, "missing")}
    assert left.count() == 0


def test_agent_config_rewrite_is_literal(spark):
    # Made-up configuration texts; the new hostname carries '$1' and a backslash on purpose.
    conf = "Server=old\r\nHostname=old\r\nServerActive=old\r\nX=Hostname=keep\r\n"
    coll = '[agent]\n    hostname = "old"\n'
    hosts = frame(spark, "hosts", [(1, "mon", "10.0.0.1", "old", "old", conf, coll)])
    ch = _changes(spark, [(1, "hostname", "rename", "mon", None, "10.0.0.1,n$1\\x")])
    got = edits.rewrite_agent_configs(edits.renamed_hosts(hosts, ch)).collect()[0]
    assert got.agent_conf == ("Server=mon.example.invalid\r\nHostname=n$1\\x\r\nServerActive=mon.example.invalid\r\n"
                              "X=Hostname=keep\r\n")
    assert got.collector_conf == '[agent]\n  hostname = "n$1\\x"\n'


def test_brand_pick_smallest_of_top_three(spark):
    b = frame(spark, "brands", [("opt", "Alpha", "r1")])
    pts = [(at(-4), "r1", 5.0, 5.0), (at(-3), "r1", 7.0, 7.0), (at(-2), "r1", 1.0, 1.0), (at(-1), "r1", 9.0, 9.0)]
    agg = frame(spark, "aggregated_bandwidth_users", pts)
    row = brands.brand_report_of(b, agg, AS_OF, pick="smallest").collect()[0]
    assert row.users == 5


def test_snapshot_files_ingest_like_the_table(spark, sf001, tmp_path):
    from streamscope.plans import ingest

    snaps = spark.read.parquet(f"{sf001}/status_snapshots.parquet")
    landed = str(tmp_path / "landed")
    snaps.write.option("compression", "gzip").json(landed)
    root = str(tmp_path / "tables")
    ingest.ingest_snapshot_files(spark, landed, root)
    got = ingest.read_points(spark, root + "/points")
    want = ingest.ingested_points(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_edge_skips_gaps_but_tracker_users_zero_on_gap(spark):
    gm = members(spark, [("g", "prt", "s1"), ("g", "trackers", "t1")])
    prt = prt_rows(spark, [(-4, 9), (-2, 7), (-1, 5)])
    live = frame(spark, "live_tracker_stat", [(at(m, 10), "t1-x", 1, 9 if m == -4 else 7 if m == -2 else 5)
                                              for m in (-4, -2, -1)])
    row = groups.resource_group_report_of(gm, prt, live, AS_OF).collect()[0]
    assert row.edge_users == 5 and row.tracker_users == 0
