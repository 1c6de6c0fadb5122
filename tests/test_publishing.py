"""Published configurations and previews, against loops that apply one request at a time."""

import random
import tempfile

import pytest
from streamscope.plans import groups, publishing
from streamscope.sources.tables import SCHEMAS, Tables
from tests.conftest import data_dir


def plain(value):
    return (value or "").strip()


def loop(brands, trackers, members, changes):
    """Outcome by seq, and the configuration, from requests applied one by one."""
    group = {r.group_name: set() for r in members}
    for r in members:
        if r.role in ("prt", "trackers") and plain(r.server_id):
            group[r.group_name].add((r.role, plain(r.server_id)))
    unit = {(r.business_unit, r.brand): r.release_id for r in brands}
    code = {r.tracker: r.server_code for r in trackers}
    outcomes = {}

    def change(held, key, action, valid, add):
        if not valid or action not in ("add", "delete"):
            return "invalid"
        if action == "add":
            if key in held:
                return "exists"
            add()
            return "added"
        if key not in held:
            return "missing"
        held.remove(key) if isinstance(held, set) else held.pop(key)
        return "deleted"

    for r in sorted({c.seq: c for c in changes}.values(), key=lambda c: c.seq):
        if r.form == "group":
            outcomes[r.seq] = change(group, r.scope, r.action, plain(r.scope), lambda: group.update({r.scope: set()}))
        elif r.form == "member":
            held, key = group.get(r.scope), (r.name, plain(r.value))
            valid = held is not None and plain(r.value) and r.name in ("prt", "trackers")
            outcomes[r.seq] = change(held, key, r.action, valid, lambda: held.add(key))
        elif r.form == "brand":
            valid = r.scope in ("opt", "spc") and plain(r.name) and plain(r.value)
            outcomes[r.seq] = change(unit, (r.scope, r.name), r.action, valid, lambda: unit.update({(r.scope, r.name): r.value}))
        elif r.form == "tracker":
            outcomes[r.seq] = change(code, r.name, r.action, plain(r.name) and plain(r.value), lambda: code.update({r.name: r.value}))
    rows = [("group", None, g, None) for g in group] + [("member", g, *m) for g in group for m in group[g]]
    rows += [("brand", *key, value) for key, value in unit.items()] + [("tracker", None, *x) for x in code.items()]
    return outcomes, rows


def check(tables):
    got_outcomes, got = publishing.published_configuration(*tables)
    outcomes, rows = loop(*[t.collect() for t in tables])
    assert {r.seq: r.outcome for r in got_outcomes.collect()} == outcomes
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_published_tables_equal_a_loop(spark, folder):
    t = Tables(spark, data_dir(folder))
    check([t.brands, t.trackers, t.group_members, t.change_requests])


def test_preview_equals_two_reports(spark, sf01):
    t = Tables(spark, sf01)
    _, rows = loop([], [], t.group_members.collect(), t.change_requests.collect())
    after = [(name, None, None) for kind, _, name, _ in rows if kind == "group"]
    after += [tuple(r[1:]) for r in rows if r[0] == "member"]
    report = lambda members: {r.group_name: (r.edge_gbps, r.edge_users, r.tracker_users) for r in groups.resource_group_report_of(
        members, t.prt_server_stat, t.live_tracker_stat).collect()}
    before, after = report(t.group_members), report(spark.createDataFrame(after, SCHEMAS["group_members"]))
    got = {r.group_name: r for r in publishing.group_edit_preview(spark, sf01).collect()}
    assert got.keys() == before.keys() | after.keys()
    for name, r in got.items():
        assert r.change == ("kept" if name in before and name in after else "added" if name in after else "deleted")
        assert (r.edge_gbps_before, r.edge_users_before, r.tracker_users_before) == before.get(name, (None,) * 3)
        assert (r.edge_gbps_after, r.edge_users_after, r.tracker_users_after) == after.get(name, (None,) * 3)
