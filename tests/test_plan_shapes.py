"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from lapledger.analytics.queries import weekly_totals
from lapledger.operators.joins import find_existing_keys
from lapledger.plans.queries import sync_all
from lapledger.plans.steps import anti_join_pending, budget_take, explode_efforts
from lapledger.schemas import EFFORT, REQUEST_KEY
from lapledger.scratch import materialize
from lapledger.sources.dataset import Dataset
from tests.comparing import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def test_pending_keys_use_one_shuffle_and_read_only_key_columns(spark, tangled_dir):
    plan = get_physical_plan(anti_join_pending(spark, tangled_dir))
    assert plan.count("Exchange") == 1
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "activity_id:bigint,account_id:bigint"
    }


def test_budget_applies_per_account_limit_before_shuffle(spark, tangled_dir):
    assert re.search(
        r"WindowGroupLimit .*99, Partial",
        get_physical_plan(budget_take(spark, tangled_dir)),
    )


def test_small_batch_is_broadcast_to_filter_large_table_before_shuffle(spark):
    plan = get_physical_plan(
        find_existing_keys(
            materialize(spark.range(10)),
            spark.range(10**12).selectExpr("id % 77 AS id"),
            ["id"],
        )
    )
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
        < plan.index("Range")
    )


def test_status_filter_is_pushed_down_and_bodies_are_parsed_once(spark, tangled_dir):
    plan = get_physical_plan(explode_efforts(spark, tangled_dir))
    assert "EqualTo(status,200)" in plan
    assert plan.count("from_json") == 1


def test_weekly_totals_prunes_unused_activity_name_column(spark, tangled_dir):
    assert "activity_name" not in get_physical_plan(weekly_totals(spark, tangled_dir))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_keyed_fetch_does_not_shuffle_raw_bodies(
    spark, configure, tangled_dir, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    dataset = Dataset(spark, tangled_dir)
    responses_df = dataset.api.answer(
        EFFORT, materialize(dataset.responses(EFFORT).select(*REQUEST_KEY).distinct())
    ).chosen
    plan = spark._jvm.PythonSQLUtils.explainString(
        responses_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and "body" not in str(shuffle_inputs)
    assert "EqualTo(status,200)" in plan
    assert ("Broadcast" in plan) == (broadcast_limit != "-1")


def test_scheduled_sync_stays_within_spark_job_limit(spark, data_dir):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    sync_all(spark, str(data_dir / "sf0.01")).toArrow()
    assert scheduler.numTotalJobs() - jobs_before <= 33
