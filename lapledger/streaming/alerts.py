"""Streaming alerts for overdue effort details and new personal records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    least,
    unix_micros,
    when,
)

from lapledger.analytics.views import SEGMENT_KEY, filter_known_segments
from lapledger.operators.columns import union_by_name
from lapledger.operators.joins import lookup_join
from lapledger.operators.ordered import partition_ordered_groups, min_measure
from lapledger.schemas import ACTIVITY, EFFORT
from lapledger.scratch import materialize
from lapledger.sources.flatten import detail_rows
from lapledger.sources.responses import ResponseReader, usable
from lapledger.sources.tables import Table
from lapledger.streaming.runner import Inbox, StreamJob
from lapledger.streaming.upserts import UpsertTable, compact_table, get_affected_rows


class DetailWaitTracker:
    """Matches each effort announced by an activity response with the next fetch of its details.

    Either event may arrive first, with any delay. An announcement is ``overdue`` until a fetch
    within ``max_wait`` is seen. A stream-stream join would need a watermark to emit overdue rows, and
    would pair every announcement of an effort with every fetch. Instead, both are appended to one event
    log, and each micro-batch makes a single pass over the events of the affected efforts.
    """

    EFFORT_KEY = ("account_id", "effort_id")

    def __init__(
        self, waits: Table, events: Table, max_wait: timedelta = timedelta(days=1)
    ) -> None:
        self.waits = UpsertTable(waits, ["response_id", "effort_id"])
        self._events = events
        self._max_wait = max_wait

    def job(self, inbox: Inbox) -> StreamJob:
        return StreamJob(inbox, [ACTIVITY, EFFORT], self._update, self._compact)

    def read(self) -> DataFrame:
        return self.waits.read()

    def _update(self, read_responses: ResponseReader, batch_id: int) -> None:
        announcements = usable(read_responses(ACTIVITY), ACTIVITY).select(
            "account_id",
            explode("payload.segment_efforts.id").alias("effort_id"),
            "fetched_at",
            "response_id",
        )
        fetches = usable(read_responses(EFFORT), EFFORT).select(
            "account_id", col("request_key").alias("effort_id"), "fetched_at"
        )
        new_events = self._events.append(
            union_by_name([announcements, fetches])
            .distinct()
            .sortWithinPartitions("effort_id")
        )
        affected_events = get_affected_rows(
            self._events.read(), new_events, self.EFFORT_KEY
        ).distinct()
        is_fetch = col("response_id").isNull()
        event_time = col("fetched_at")
        newest_first = partition_ordered_groups(
            affected_events,
            self.EFFORT_KEY,
            [event_time.desc(), asc_nulls_first("response_id")],
        )
        events_with_next_fetch = newest_first.with_earlier(
            next_fetch=min_measure(when(is_fetch, event_time))
        ).rows
        wait_micros = unix_micros("next_fetch") - unix_micros(event_time)
        detailed_at = when(
            wait_micros <= self._max_wait // timedelta(microseconds=1),
            col("next_fetch"),
        )
        waits = events_with_next_fetch.where(~is_fetch).select(
            "response_id",
            "effort_id",
            "account_id",
            event_time.alias("announced_at"),
            detailed_at.alias("detailed_at"),
            detailed_at.isNull().alias("overdue"),
        )
        self.waits.upsert(waits, batch_id)

    def _compact(self) -> None:
        self.waits.compact()
        compact_table(self._events, "effort_id", lambda events: events.distinct())


class RecordAlerts:
    """Appends an alert when a response improves on the best known time for that account and segment.

    State is kept in ``best_times``, which is initialized from the stored details. Micro-batches must
    be processed in arrival order.
    """

    RECORD = ("account_id", *SEGMENT_KEY)

    def __init__(self, alerts: Table, best_times: Table, details: DataFrame) -> None:
        self._alerts = alerts
        self._marks = UpsertTable(best_times, (*SEGMENT_KEY, "account_id"))
        self._details = details

    def job(self, inbox: Inbox) -> StreamJob:
        if not self._marks.log.exists():
            self._marks.upsert(self._best(self._timed(self._details)), batch_id=-1)
        return StreamJob(inbox, [EFFORT], self._update, self._compact)

    def read(self) -> DataFrame:
        return self._alerts.read()

    @staticmethod
    def _timed(details: DataFrame) -> DataFrame:
        return (
            filter_known_segments(details)
            .withColumnRenamed("segment_pr_time", "pr_time")
            .where(col("pr_time") > 0)
        )

    def _best(self, pr_times: DataFrame) -> DataFrame:
        return pr_times.groupBy(*self.RECORD).agg(F.min("pr_time").alias("pr_time"))

    def _update(self, read_responses: ResponseReader, batch_id: int) -> None:
        pr_times = self._timed(detail_rows(usable(read_responses(EFFORT), EFFORT)))
        pr_times = pr_times.select("response_id", *self.RECORD, "pr_time")
        ordered_times = partition_ordered_groups(
            pr_times.distinct(), self.RECORD, ["response_id"]
        )
        stored_bests = self._marks.before_batch(
            batch_id, ordered_times.rows
        ).withColumnRenamed("pr_time", "mark")
        previous_best = col("previous_best")
        improvements = materialize(
            lookup_join(
                ordered_times.with_earlier(batch_best=min_measure("pr_time")).rows,
                stored_bests,
                self.RECORD,
                "left",
            )
            .select(
                *pr_times.columns, least("mark", "batch_best").alias("previous_best")
            )
            .where(previous_best.isNull() | (col("pr_time") < previous_best))
        )
        self._marks.upsert(self._best(improvements), batch_id)
        self._alerts.append_missing(
            improvements.where(previous_best.isNotNull()), ["response_id"]
        )

    def _compact(self) -> None:
        self._marks.compact()
        compact_table(self._alerts, "response_id")
