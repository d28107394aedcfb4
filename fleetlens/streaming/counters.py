"""Counters of serious advisories per device, kept current from single changes of its matches.

For each match the newest change is held with what it adds to the counters.  A newer one takes
its place; an older or repeated one changes nothing.  So the counters equal a full recount at any time, in whatever order the changes come.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetlens.functions.text import norm_lower, norm_upper
from fleetlens.streaming.shards import HeldTable, shard_of

OPERATIONS = ["insert", "update", "delete"]
DEVICE = ["platform_account_id", "serial_number"]
COUNTERS = ["critical", "high", "affected"]
#: Of two changes of a match the greater one is newer.
CHANGE = ["at", "change_id", *COUNTERS]
COUNTER_SCHEMA = "platform_account_id string, serial_number string, critical long, high long, affected long"


def device_totals(matches: pd.DataFrame) -> pd.DataFrame:
    return matches.groupby(DEVICE, dropna=False, sort=False)[COUNTERS].sum().reset_index()


class DeviceCounters(StatefulProcessor):
    """The newest change of each match of a shard's devices; the counters are the sums over them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.matches = HeldTable(handle, "matches")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held, new = self.matches.get(), [part[[*DEVICE, "psirt_id", *CHANGE]] for part in rows]
        newest = (pd.concat(new if held is None else [held, *new]).sort_values(CHANGE)
                  .drop_duplicates([*DEVICE, "psirt_id"], keep="last"))
        self.matches.put(newest)
        totals = device_totals(newest)
        if held is not None:
            known = totals.merge(device_totals(held), "left", [*DEVICE, *COUNTERS], indicator="known")["known"]
            totals = totals[(known == "left_only").to_numpy()]
        yield totals


def known_changes(changes: DataFrame, known: bool = True) -> DataFrame:
    """The changes whose operation is one of ``OPERATIONS``, or all others."""
    is_known = F.coalesce(F.col("operation").isin(OPERATIONS), F.lit(False))
    return changes.where(is_known if known else ~is_known)


def match_counters(changes: DataFrame) -> DataFrame:
    """A device's current counters whenever they change, from a stream of changes of its matches."""
    severity, present = norm_lower("severity_level_name"), F.col("operation") != "delete"
    serious = [present & severity.eqNullSafe(level) for level in ("critical", "high")]
    affected = (serious[0] | serious[1]) & norm_upper("vulnerability_status").eqNullSafe("VUL")
    return (known_changes(changes)
            .select(shard_of(*DEVICE), *DEVICE, "psirt_id", F.unix_micros("changed_at").alias("at"), "change_id",
                    *(flag.cast("long").alias(name) for name, flag in zip(COUNTERS, [*serious, affected], strict=True)))
            .groupBy("shard").transformWithStateInPandas(DeviceCounters(), COUNTER_SCHEMA, "update", "none"))
