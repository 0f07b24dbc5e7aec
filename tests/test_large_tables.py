"""Tests that large-table code paths limit shuffles and sorts without changing the results."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from motorledger.analytics.lending import financing_penetration_rollup
from motorledger.jobs import colocating
from motorledger.maintenance.extracts import ingest_extracts
from motorledger.maintenance.vehicle_status import merge_vehicle_status
from motorledger.operators import grouping
from motorledger.operators.scratch import materialize
from motorledger.plans.dealers import with_first_sale
from motorledger.quality.deliveries import redelivery_changes
from motorledger.quality.registrations import (
    distinct_registrations,
    profile_registration_files,
)
from motorledger.sinks.store import Release, Store
from motorledger.sources.inputs import Inputs
from tests.builders import make_records
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    to_sorted_tuples,
)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size so that the test tables need multiple tasks."""
    monkeypatch.setattr(grouping, "TASK_BYTES", 8000)


@pytest.fixture
def large_lookups(configured):
    """Lower the broadcast join threshold so that the test tables exceed it."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "1"})


@pytest.fixture
def plans_run(spark):
    """Return a function that filters the physical plans executed in this test by substring."""

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(50)
        )
        return {
            run.executionId(): run for run in map(recent.apply, range(recent.size()))
        }

    def find_plans(substring: str) -> list[str]:
        plans = [
            run.physicalPlanDescription()
            for run_id, run in get_recent_executions().items()
            if run_id > baseline_id
        ]
        return [plan for plan in plans if substring in plan]

    baseline_id = max(get_recent_executions(), default=-1)
    return find_plans


def test_buckets_are_small_enough_to_sort_in_memory(
    spark, empty_dir, store, monkeypatch
):
    inputs = Inputs(spark, empty_dir)
    bucket_specs = set()
    monkeypatch.setattr(type(inputs.registrations), "count", lambda df: 200_000_000)
    monkeypatch.setattr(
        Release,
        "replace_bucketed",
        lambda *_, **kwargs: bucket_specs.add(kwargs["buckets"]),
    )
    with store.release() as release:
        colocating.write_colocated(release, inputs.registrations, inputs.dealer_sales)
    (buckets,) = bucket_specs
    assert 200_000_000 / buckets.count < 1_000_000


def test_multi_month_delivery_is_not_sorted_before_write(
    spark, inputs_of, store, plans_run
):
    file_names = [
        f"15.{month:02d}{year}.xlsx"
        for year in range(2017, 2022)
        for month in range(1, 13)
    ]
    input_dir = inputs_of(registrations=[{"src_file": name} for name in file_names * 2])
    stored_df = ingest_extracts(Inputs(spark, input_dir).registrations, store)
    (plan,) = plans_run("__partition_columns")
    assert "Sort" not in plan
    assert to_sorted_tuples(stored_df, "src_row", "src_file") == list(
        enumerate(file_names * 2, 1)
    )
    assert len(store.months("registrations")) == len(file_names)


def test_first_sale_join_shuffles_few_unmatched_vehicles(
    spark, inputs_of, large_lookups
):
    sales = [{"vehicle_id": f"V {n}", "dealer": f"d{n}"} for n in range(0, 20_000, 10)]
    vehicles_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id src_row", "concat('V', id) vehicle_key"
    )
    inputs = Inputs(spark, inputs_of(dealer_sales=sales))
    joined_df = with_first_sale(vehicles_df, inputs.dealer_sales, "dealer")
    actual = to_sorted_tuples(
        joined_df.withColumn("task", spark_partition_id()), "src_row", "dealer", "task"
    )
    assert [row[:2] for row in actual] == [
        (n, None if n % 10 else f"d{n}") for n in range(20_000)
    ]
    join_partitions = {partition_id for _, dealer, partition_id in actual if dealer}
    assert sum(partition_id in join_partitions for *_, partition_id in actual) < 2500


def test_deduplication_shuffles_once(spark, inputs_of, small_tasks):
    unskewed_rows = [
        {"vehicle_id": f"V{n // 2}", "src_file": f"{n % 2}.xlsx"} for n in range(200)
    ]
    plan = get_physical_plan(
        distinct_registrations(spark, inputs_of(registrations=unskewed_rows))
    )
    assert plan.count("Exchange") == 1
    input_dir = inputs_of(
        registrations=unskewed_rows
        + [{"src_file": f"{n % 3}.xlsx"} for n in range(100)]
    )
    result_df = distinct_registrations(spark, input_dir)
    assert_same_rows(
        result_df, run_reference_query("distinct_registrations", input_dir)
    )


def test_rollup_preaggregates_by_municipality(spark, awkward_dir, small_tasks):
    result_df = financing_penetration_rollup(spark, awkward_dir)
    assert "vehicle_key" not in re.search("Expand.*", get_physical_plan(result_df))[0]
    assert_same_rows(
        result_df, run_reference_query("financing_penetration_rollup", awkward_dir)
    )


def test_file_profiling_uses_small_input_splits(spark, awkward_dir, monkeypatch):
    split_sizes = []

    def materialize_spy(df):
        split_sizes.append(
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        return materialize(df)

    monkeypatch.setattr(
        "motorledger.quality.registrations.materialize", materialize_spy
    )
    result_df = profile_registration_files(spark, awkward_dir)
    assert split_sizes == [8 << 20]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    assert_same_rows(
        result_df, run_reference_query("profile_registration_files", awkward_dir)
    )


def test_redelivery_comparison_repartitions_large_input(
    spark, awkward_dir, small_tasks
):
    result_df = redelivery_changes(spark, awkward_dir)
    assert "REPARTITION_BY_NUM" in get_physical_plan(result_df)
    assert_same_rows(result_df, run_reference_query("redelivery_changes", awkward_dir))


def test_merge_shuffles_only_affected_vehicles(
    spark, inputs_of, large_lookups, plans_run
):
    store = Store(spark)
    columns = "src_row src_file vehicle_id"

    def merge_batch(batch_no: int, *rows: tuple) -> list[tuple]:
        inputs = Inputs(spark, inputs_of(registrations=make_records(columns, *rows)))
        status_df = merge_vehicle_status(
            inputs.registrations, inputs.creditors, store, batch_no
        )
        return to_sorted_tuples(status_df, "vehicle_key", "src_row", "changed_in")

    initial_status = merge_batch(
        1, (1, "year", "A"), (2, "year", " "), (3, "year", "B"), (4, "01.032022", "B")
    )
    assert initial_status == [("A", 1, 1), ("B", 4, 1)] and not plans_run("LeftSemi")
    assert merge_batch(2, (5, "02.032022", "C")) == [
        ("A", 1, 1),
        ("B", 3, 2),
        ("C", 5, 2),
    ]
    assert plans_run("_page")
