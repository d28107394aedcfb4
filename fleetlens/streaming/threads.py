"""Context switches as requests arrive: each request against the one before it in its thread.

Requests don't arrive in the order in which they were made.  So each thread holds its requests back
until the watermark has passed them; then no earlier one can come any more, and they are
labelled in order of time.  The labels are those of the batch report, however the stream is
cut into micro-batches.  A request that arrives later than ``lateness`` behind the newest one gets no label.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetlens.plans.conversation import entity_filters, merged_filters
from fleetlens.streaming.shards import HeldTable, shard_of

SWITCH_SCHEMA = "trace_id string, thread_id string, start_time timestamp, label string"


def entity_json(context: str = "context") -> Column:
    """The request's entity filters as JSON text of sorted (key, sorted values) entries."""
    return F.to_json(entity_filters(merged_filters(context)))


def switch_label(earlier: str | None, now: str) -> str:
    """The label of a request with the filters ``now``, both as JSON text; the first of a thread has no earlier one."""
    if earlier is None or earlier == now:
        return "no_switch"
    before, after = ({e["key"]: e["value"] for e in json.loads(text)} for text in (earlier, now))
    if not after:
        return "filters_cleared"
    return "filters_narrowed" if all(after.get(k) == v for k, v in before.items()) else "entity_changed"


class SwitchLabels(StatefulProcessor):
    """Holds the requests that may still be overtaken, and of each thread the last one that was labelled."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.requests = HeldTable(handle, "requests")

    def _wake(self, waiting: pd.Series) -> None:
        """Have the timer called as soon as the watermark passes the earliest time in ``waiting``."""
        self.handle.registerTimer(int(waiting.min()) // 1000 + 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = self.requests.get()
        new = pd.concat([part[["thread_id", "at", "trace_id", "entities"]] for part in rows]).assign(labelled=False)
        waiting = new["at"][:0] if held is None else held["at"][~held["labelled"]]
        if waiting.empty or new["at"].min() < waiting.min():
            self._wake(new["at"])
        self.requests.put(new if held is None else pd.concat([held, new]))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        held = self.requests.get()
        passed = held["labelled"] | (held["at"] <= timerValues.getCurrentWatermarkInMs() * 1000)
        done, rest = held[passed].sort_values(["labelled", "at", "trace_id"], ascending=[False, True, True]), held[~passed]
        if done["labelled"].all():
            return
        earlier = done.groupby("thread_id", dropna=False)["entities"].shift()
        last = done.drop_duplicates("thread_id", keep="last").assign(labelled=True)
        self.requests.put(pd.concat([last, rest]))
        if len(rest):
            self._wake(rest["at"])
        done = done.assign(earlier=earlier.astype(object).where(earlier.notna(), None))[~done["labelled"]]
        yield pd.DataFrame({"trace_id": done["trace_id"], "thread_id": done["thread_id"], "start_time": pd.to_datetime(done["at"], unit="us"),
                            "label": [switch_label(*x) for x in zip(done["earlier"], done["entities"], strict=True)]})


def context_switch_labels(traces: DataFrame, lateness: str = "72 hours") -> DataFrame:
    """Label each arriving request against the one before it in its thread, by start time and trace id.

    A thread's state is the filters of its last labelled request, which stay for good, and
    the requests of the last ``lateness``.
    """
    requests = traces.select(shard_of("thread_id"), "trace_id", "thread_id", "start_time", F.unix_micros("start_time").alias("at"),
                             entity_json().alias("entities"))
    return requests.withWatermark("start_time", lateness).groupBy("shard").transformWithStateInPandas(
        SwitchLabels(), SWITCH_SCHEMA, "append", "eventTime")
