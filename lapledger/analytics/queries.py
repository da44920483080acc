"""Analytics report queries that run against a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.analytics import activities, efforts, routes, segments, training
from lapledger.schemas import DETAILS, EFFORT, HISTORY
from lapledger.sources.dataset import Dataset


def weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return training totals per account, week and sport, with the previous week's distance.

    Weeks start on Monday in UTC. As in all date-based reports, activities are deduplicated to the first
    ingested row, and those without a parseable start date are excluded.
    """
    return training.aggregate_weekly_volume(Dataset(spark, folder).stored(HISTORY))


def sport_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals by year and sport, with subtotals and a grand total.

    Subtotal rows use -1 for the year or "all" for the sport. ``mean_speed`` only includes activities with
    a positive distance and moving time.
    """
    return training.aggregate_yearly_volume(Dataset(spark, folder).stored(HISTORY))


def rolling_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compare moving time over rolling 7-day and 28-day windows.

    A ``load_ratio`` of 1 indicates steady training, and 4 means that all training was in the last week.
    """
    return training.compute_load_ratios(Dataset(spark, folder).stored(HISTORY))


def fitness_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute long-term fitness and short-term fatigue after each training day."""
    return training.compute_fitness_fatigue(Dataset(spark, folder).stored(HISTORY))


def activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each account's streaks of consecutive active days."""
    return training.find_active_streaks(Dataset(spark, folder).stored(HISTORY))


def personal_bests(spark: SparkSession, folder: str) -> DataFrame:
    """Find activities that set a personal record for distance, moving time or elevation gain.

    Records are tracked per account and sport, and ties don't count. ``still_stands`` flags the current
    records.
    """
    return activities.find_personal_records(Dataset(spark, folder).stored(HISTORY))


def overlapping_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Group activities that overlap in time and flag the one to keep in each group.

    Overlaps occur when two devices record the same workout. The group id is its lowest activity id.
    """
    return activities.group_overlapping_activities(
        Dataset(spark, folder).stored(HISTORY)
    )


def flag_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find activities whose speed is an outlier for their sport.

    Outliers suggest a signal error or a mislabelled sport. Medians are used so that the outliers don't skew
    the baseline.
    """
    return activities.find_speed_outliers(Dataset(spark, folder).stored(HISTORY))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate speed percentiles for each sport."""
    return activities.estimate_speed_percentiles(Dataset(spark, folder).stored(HISTORY))


def effort_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write a typed fact table joining activities, efforts and details.

    ``state`` is ``complete``, ``pending`` if the details are missing, or ``no_efforts`` for a placeholder.
    """
    dataset = Dataset(spark, folder)
    return dataset.output("effort_facts").overwrite(
        efforts.build_effort_facts(dataset.snapshot())
    )


def pr_on_activity_date(spark: SparkSession, folder: str) -> DataFrame:
    """Flag efforts where the personal record on the segment was set on the activity's date.

    Records have day granularity, so every lap on that date is flagged. An unparseable date yields false.
    """
    return efforts.flag_pr_dates(Dataset(spark, folder).stored(DETAILS))


def max_speed_in_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each effort by how likely it is that the activity's top speed was reached during it."""
    return efforts.assess_top_speed_evidence(Dataset(spark, folder).stored(DETAILS))


def effort_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each effort's time and speed, compared with the account's PR and all efforts on the segment.

    Each lap counts separately. Tied times share a ``personal_rank`` and don't count as slower.
    """
    return efforts.compare_effort_performance(Dataset(spark, folder).responses(EFFORT))


def segment_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table with one row per segment."""
    dataset = Dataset(spark, folder)
    return dataset.output("segments").overwrite(
        segments.build_segment_catalog(dataset.stored(DETAILS))
    )


def segment_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts ranked in the top ten on each segment.

    ``gap_seconds`` is the time behind first place, and ``field_size`` is the number of accounts with a time
    on the segment.
    """
    return segments.build_leaderboard(Dataset(spark, folder).stored(DETAILS))


def pr_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Return the personal record history for each account and segment.

    There is one row per day the record improved, with the seconds gained and days since the previous record.
    """
    return segments.get_pr_progression(Dataset(spark, folder).stored(DETAILS))


def approx_popular_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most popular segments, with estimated effort counts."""
    return segments.find_heavy_hitters(Dataset(spark, folder).stored(DETAILS))


def segment_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of segments that frequently occur in the same activity.

    A ``lift`` above 1 means that they co-occur more often than expected if they were independent.
    """
    return routes.find_cooccurring_segments(Dataset(spark, folder).stored(DETAILS))


def repeated_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the routes that each account repeats."""
    return routes.find_repeated_routes(Dataset(spark, folder).stored(DETAILS))


def similar_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate routes across all accounts.

    Each route is identified by its lowest activity id.
    """
    return routes.find_similar_routes(Dataset(spark, folder).stored(DETAILS))


def segment_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of segments linked by shared activities."""
    return routes.find_segment_networks(Dataset(spark, folder).stored(DETAILS))
