"""Entrance and exit boards for every region, updated incrementally as messages arrive.

The only full-history inputs to the boards are the latest position fix per region and the latest transition per
region pair. Both are summarized by contact day. Each batch re-aggregates only the day partitions it changed, which
lets a correction move an anchor time backwards, and then reads only the partitions that contain board rows.
"""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from skytally.dashboard.history import explode_handovers, region_scopes
from skytally.dashboard.recent import WINDOW_SECONDS, window_start
from skytally.functions.epochs import time_of_day
from skytally.operators.reuse import prepare_lookup, materialize
from skytally.regions.airspace import Airspace
from skytally.schemas import MESSAGE_POSITION
from skytally.sources.keyed_table import TableLayout
from skytally.sources.tables import read_with_schema, write_output
from skytally.streaming.consumer import StateConsumer
from skytally.streaming.transition_log import TRANSITION_LOG, TransitionLog

BOARDS_SCHEMA = (
    "selected_ident string, board string, board_pos bigint, icao24 string, callsign string, "
    "time_position bigint, board_time string, other_ident string"
)
# An entry in `newest` with a null `ident_prev` is a region's latest airborne fix.
# `commits` records the source commits the summary was computed from.
DAY_SUMMARIES = TableLayout(
    columns="contact_day string, commits string, "
    "newest array<struct<ident_prev string, ident_new string, time_position bigint>>",
    key=("contact_day",),
)


class RegionBoards(StateConsumer):
    """Maintains the state table, its transition log and `boards`, which holds each region's boards in display order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        airspace: Airspace,
        window_seconds: int = WINDOW_SECONDS,
    ):
        super().__init__(spark, folder)
        self._airspace = airspace
        self._window_seconds = window_seconds
        self._log = TransitionLog(spark, folder, airspace)
        self._summaries = self._table("day_summaries", DAY_SUMMARIES)

    def restore(self, states: DataFrame) -> None:
        super().restore(states)
        self._log.update(states, arrival_order=())
        self._refresh()

    def result(self) -> DataFrame:
        return read_with_schema(self.spark, f"{self.folder}/boards", BOARDS_SCHEMA)

    def _store(self, reports: DataFrame, batch_id: str | None) -> None:
        super()._store(reports, batch_id)
        self._log.update(reports, MESSAGE_POSITION, batch_id)
        self._refresh()

    def _refresh(self) -> None:
        self._sum_up_changed_days()
        daily_latest = materialize(
            self._summaries.read().select("contact_day", inline("newest"))
        )
        fixes = daily_latest.filter("ident_prev IS NULL").withColumnRenamed(
            "ident_new", "ident"
        )
        latest_by_pair = daily_latest.filter("ident_prev IS NOT NULL")
        anchors = prepare_lookup(
            region_scopes(fixes, latest_by_pair)
            .select("selected_ident", "anchor_time")
            .distinct()
        )

        def get_recent_handovers(transitions: DataFrame) -> DataFrame:
            is_recent = col("time_position") >= window_start(self._window_seconds)
            return (
                explode_handovers(transitions)
                .join(anchors, "selected_ident")
                .filter(is_recent)
            )

        days = (
            get_recent_handovers(latest_by_pair)
            .agg(collect_set("contact_day"))
            .first()[0]
        )
        newest_first = (
            desc("time_position"),
            desc("last_contact"),
            "icao24",
            "other_ident",
        )
        board_pos = row_number().over(
            Window.partitionBy("selected_ident", "direction").orderBy(*newest_first)
        )
        boards = get_recent_handovers(self._log.transitions.read(days)).select(
            "selected_ident",
            col("direction").alias("board"),
            board_pos.cast("bigint").alias("board_pos"),
            "icao24",
            "callsign",
            "time_position",
            time_of_day("time_position").alias("board_time"),
            "other_ident",
        )
        write_output(
            boards.orderBy("selected_ident", "board", "board_pos"),
            self.folder,
            "boards",
        )

    def _sum_up_changed_days(self) -> None:
        """Recompute stale day summaries. Changes are detected by comparing commits, so a crash loses no updates."""
        tables = (self.states, self._log.transitions)
        summarized_commits = dict(
            self._summaries.read().select("contact_day", "commits").collect()
        )
        current = {
            day: json.dumps([table.commits.get(day, [])[-1:] for table in tables])
            for day in self.states.commits
        }
        changed_days = {
            day: commits
            for day, commits in current.items()
            if commits != summarized_commits.get(day)
        }
        if not changed_days:
            return
        day = TRANSITION_LOG.day().alias("contact_day")
        pair_cols = ("ident_prev", "ident_new")
        airborne = self._airspace.enrich(
            self.states.read(changed_days).filter("NOT on_ground")
        )
        summaries = (
            self._log.transitions.read(changed_days)
            .select(day, *pair_cols, "time_position")
            .union(airborne.select(day, lit(None), "ident", "time_position"))
            .groupBy("contact_day", *pair_cols)
            .agg(F.max("time_position").alias("time_position"))
            .groupBy("contact_day")
            .agg(collect_list(struct(*pair_cols, "time_position")).alias("newest"))
        )
        commits_df = self.spark.createDataFrame(
            list(changed_days.items()), "contact_day string, commits string"
        )
        self._summaries.upsert(commits_df.join(summaries, "contact_day", "left"))
