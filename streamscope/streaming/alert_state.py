"""Per-source state of the dead-source alert stream (runs inside Python workers).

The module depends on pandas only and is shipped to the workers by value, so executors do
not need this package installed to run the alert stream.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

ALERT_SCHEMA = "source_name string, listing_id long, alerted_at timestamp, extra_tag string"
#: What the stream gives: alerts, and listings that came late.
EVENT_SCHEMA = f"{ALERT_SCHEMA}, late boolean"
STATE_SCHEMA = "dead boolean, fetched_at timestamp, listing_id long"


def alerts(key, batches, state):
    """Per source: walk its listings in (fetched_at, listing_id) order, emitting an alert
    when it turns dead; the last state carries over to the next micro-batch. A listing older
    than that state can no longer be placed, so it is reported as ``late`` instead.

    Item rows arrive in Arrow chunks; each chunk is folded into one summary per listing
    (dead or not, and the tag of its first dead item), so memory follows the number of
    listings in the micro-batch, not the number of items.
    """
    (source,) = key
    listings_seen: dict = {}
    for chunk in batches:
        chunk = chunk.sort_values(["fetched_at", "listing_id", "item"])
        for (fetched_at, listing_id), rows in chunk.groupby(["fetched_at", "listing_id"], sort=False):
            dead_rows = rows[rows["dead"]]
            k = (pd.Timestamp(fetched_at), int(listing_id))
            found = (int(dead_rows.iloc[0]["item"]), dead_rows.iloc[0]["extra_tag"]) if len(dead_rows) else (None, None)
            prev = listings_seen.get(k, (None, None))
            # Keep the dead item with the smallest position seen so far for this listing.
            if prev[0] is None or (found[0] is not None and found[0] < prev[0]):
                listings_seen[k] = found if found[0] is not None else prev
    prev_dead = False
    last = None
    if state.exists:
        prev_dead, last_at, last_id = state.get
        last = (pd.Timestamp(last_at), int(last_id))
    out = []
    for k in sorted(listings_seen):
        item, tag = listings_seen[k]
        if last is not None and k <= last:
            if k < last:
                out.append((source, k[1], k[0].to_pydatetime(), tag, True))
            continue
        dead = item is not None
        if dead and not prev_dead:
            out.append((source, k[1], k[0].to_pydatetime(), tag, False))
        prev_dead = dead
        last = k
    if last is not None:
        state.update((bool(prev_dead), last[0].to_pydatetime(), int(last[1])))
    yield pd.DataFrame(out, columns=["source_name", "listing_id", "alerted_at", "extra_tag", "late"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
