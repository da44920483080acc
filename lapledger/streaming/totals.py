"""Counts and sums that are updated incrementally as responses arrive, in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    struct,
    zeroifnull,
)

from lapledger.analytics.views import sport
from lapledger.functions.arithmetic import sum_or_zero
from lapledger.functions.dates import parse_timestamp, utc_week
from lapledger.limits import DEFAULT_QUOTA, Quota
from lapledger.monitoring.quota import remaining_quota, count_calls_per_window
from lapledger.operators.columns import union_by_name
from lapledger.operators.joins import unstored
from lapledger.schemas import ENDPOINTS, HISTORY, LISTING, OBSERVATION_ORDER
from lapledger.scratch import materialize
from lapledger.sources.flatten import get_latest_observations
from lapledger.sources.responses import ResponseReader, read_landed_calls, usable
from lapledger.sources.tables import Table
from lapledger.streaming.runner import Inbox, StreamJob
from lapledger.streaming.upserts import UpsertTable


def _apply_deltas(totals: UpsertTable, deltas: DataFrame, batch_id: int) -> DataFrame:
    """Return updated totals for the affected keys by adding ``deltas`` to their values before this batch."""
    deltas = materialize(deltas)
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in deltas.drop(*totals.key).columns
    ]
    updated_totals = (
        union_by_name([deltas, totals.before_batch(batch_id, deltas)])
        .groupBy(*totals.key)
        .agg(*sum_exprs)
    )
    return updated_totals.select(*deltas.columns)


class QuotaWindows:
    """Maintains call and failure counts per account and quota window.

    Duplicates can arrive arbitrarily late, so the ids of calls already counted are kept in ``counted_calls``.
    Ids increase in arrival order, so each batch scans only a small part of that table.
    """

    def __init__(
        self, counts: Table, counted_calls: Table, quota: Quota = DEFAULT_QUOTA
    ) -> None:
        self.counts = UpsertTable(counts, ("account_id", "window_start"))
        self._counted = UpsertTable(counted_calls, ("endpoint_no", "response_id"))
        self._quota = quota

    def job(self, inbox: Inbox) -> StreamJob:
        return StreamJob(inbox, ENDPOINTS, self._update, self._compact)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _update(self, read_responses: ResponseReader, batch_id: int) -> None:
        call_key = self._counted.key
        calls = materialize(
            read_landed_calls(read_responses)
            .select(*call_key, "account_id", "fetched_at", "status")
            .distinct()
        )
        new_calls = unstored(
            calls,
            self._counted.before_batch(batch_id, calls.select(*call_key)),
            call_key,
        )
        counts = _apply_deltas(
            self.counts, count_calls_per_window(new_calls, self._quota), batch_id
        )
        self.counts.upsert(
            counts.withColumn(
                "window_left", remaining_quota(self._quota.per_window, col("calls"))
            ),
            batch_id,
        )
        self._counted.upsert(new_calls.select(*call_key), batch_id)

    def _compact(self) -> None:
        self.counts.compact()
        self._counted.compact()


class WeeklyTotals:
    """Maintains totals per account, week and sport from each activity's latest observation.

    An edit can move an activity to another week or sport, and streaming aggregations don't support
    retractions. Each activity's contribution is therefore kept in ``observations``. A batch subtracts
    the old contributions of the changed activities and adds their new ones.
    """

    GROUP = ("account_id", "week_start", "sport")

    def __init__(self, totals: Table, observations: Table) -> None:
        self.totals = UpsertTable(totals, ("account_id", "sport", "week_start"))
        self._sightings = UpsertTable(observations, HISTORY.account_key)

    def job(self, inbox: Inbox) -> StreamJob:
        return StreamJob(inbox, [LISTING], self._update, self._compact)

    def read(self) -> DataFrame:
        total_distance = (
            col("exact_distance").cast("double") + col("other_distance")
        ).alias("total_distance")
        non_empty_totals = self.totals.read().where(col("activity_count") > 0)
        return non_empty_totals.select(
            *self.GROUP, "activity_count", total_distance, "total_moving_time"
        )

    def _update(self, read_responses: ResponseReader, batch_id: int) -> None:
        activity_key = HISTORY.account_key
        week_start = utc_week(parse_timestamp("start_date")).alias("week_start")
        batch_df = materialize(
            get_latest_observations(usable(read_responses(LISTING), LISTING)).select(
                *activity_key,
                struct(*OBSERVATION_ORDER).alias("seen"),
                struct(week_start, sport(), "distance", "moving_time").alias("share"),
            )
        )
        previous_df = self._sightings.before_batch(batch_id, batch_df).toDF(
            *activity_key, "old_seen", "old_share"
        )
        is_newer = col("old_seen").isNull() | (col("seen") > col("old_seen"))
        updates = materialize(
            batch_df.join(previous_df, list(activity_key), "left").where(is_newer)
        )
        self.totals.upsert(
            _apply_deltas(self.totals, self._differences(updates), batch_id), batch_id
        )
        self._sightings.upsert(updates.select(*batch_df.columns), batch_id)

    def _differences(self, updates: DataFrame) -> DataFrame:
        """Compute the deltas per group, summing distances as decimals so that retractions leave no rounding error.

        Any residual that the decimal type can't represent is summed separately in ``other_distance``.
        """
        signed_contributions = arrays_zip(lit([1, -1]), array("share", "old_share"))
        sign = col("sign")
        decimal_distance = zeroifnull(col("distance").try_cast("decimal(28, 12)"))
        return (
            updates.where(~col("share").eqNullSafe(col("old_share")))
            .select("account_id", inline(signed_contributions).alias("sign", "share"))
            .select("account_id", sign, "share.*")
            .where(col("week_start").isNotNull())
            .withColumn("distance", sign * col("distance"))
            .groupBy(*self.GROUP)
            .agg(
                F.sum(sign).alias("activity_count"),
                F.sum(decimal_distance).alias("exact_distance"),
                F.sum(col("distance") - decimal_distance).alias("other_distance"),
                F.sum(sign * col("moving_time")).alias("total_moving_time"),
            )
        )

    def _compact(self) -> None:
        self.totals.compact()
        self._sightings.compact()
