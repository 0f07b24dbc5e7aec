"""Tests that hot keys are salted without AQE and bucketed inputs are joined without a shuffle."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, raise_error, when

from motorledger.analytics.network import finance_zone_mix
from motorledger.jobs.colocating import colocate_inputs
from motorledger.operators.components import connected_components, shared_token_edges
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.operators.skew import balanced_lookup, find_hot_keys
from motorledger.plans.dealers import with_first_sale
from motorledger.plans.lenders import with_creditor_name
from motorledger.plans.registrations import market_registrations
from motorledger.quality.lookups import lookup_coverage
from motorledger.quality.reconciliation import legacy_join_inflation
from motorledger.quality.registrations import repeated_vehicles
from motorledger.session import run_concurrently
from motorledger.settings import DEFAULT_SETTINGS
from motorledger.sources.inputs import Inputs
from tests.builders import write_inputs
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    to_sorted_tuples,
    task_sizes,
)

ROWS, TASKS = 8000, 16
NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": str(TASKS),
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write inputs where half the rows share a vehicle and creditor and a quarter have null IDs."""
    keys = [None if n % 4 == 1 else n % 2 * n for n in range(ROWS)]
    registrations = [
        {"vehicle_id": None if key is None else f"V {key}", "creditor_id": key}
        for key in keys
    ]
    sales = [
        {"showroom": f"s{n}", "dealer": f"d{n}", "sale_month": n % 7 + 1} | row
        for n, row in enumerate(registrations[::3])
    ]
    creditors = [{"tax_id": key, "entity": f"Banco {key}"} for key in range(50)]
    folder = tmp_path_factory.mktemp("skewed")
    return write_inputs(
        folder, registrations=registrations, dealer_sales=sales, creditors=creditors
    )


@pytest.fixture(scope="module")
def bucketed_dir(spark, skewed_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bucketed") / "it's 100% año")
    colocate_inputs(spark, skewed_dir, folder, bucket_count=TASKS)
    return folder


@pytest.fixture
def fullest_join_task(spark, monkeypatch):
    """Return a function that gets the maximum rows per task across all joins made by the test."""
    dataframe_class = type(spark.range(0))
    joined_dfs = []
    original_join = dataframe_class.join

    def record_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    def get_max_task_size():
        sizes_per_join = run_concurrently(
            spark, [partial(task_sizes, joined_df.select()) for joined_df in joined_dfs]
        )
        return max(size for sizes in sizes_per_join for size in sizes)

    monkeypatch.setattr(dataframe_class, "join", record_join)
    return get_max_task_size


def test_only_hot_keys_are_salted_in_proportion_to_frequency(spark):
    key = when(col("id") % 2 == 0, -1).when(col("id") % 20 != 1, col("id")).alias("key")
    df = spark.range(0, 200_000, 1, 7).select(key)
    salt_count = find_hot_keys(df, ["key"], tasks=50).parts().alias("parts")
    salt_counts_by_key = dict(
        df.select("key", salt_count).where("parts > 1").distinct().collect()
    )
    assert salt_counts_by_key == {-1: 512, None: 64}
    assert not find_hot_keys(df.where("key > 0"), ["key"]).hashes
    assert not find_hot_keys(df.limit(0), ["key"]).hashes


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, configured, how, nulls_match):
    configured(NO_BROADCAST_OR_AQE_CONF)
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id")).cast("int")
    df = spark.range(600).select(key.alias("key"), "id")
    lookup_rows = [(0, "a"), (0, "b"), (None, "c"), (4, "d"), (2**40, "e")]
    lookup_df = materialize(spark.createDataFrame(lookup_rows, "key long, name string"))
    salted_df = balanced_lookup(df, lookup_df, "key", how, nulls_match=nulls_match)
    assert "explode" in get_physical_plan(salted_df)
    assert_same_rows(
        salted_df, lookup(df, lookup_df, "key", how, nulls_match=nulls_match)
    )


def test_broadcast_lookup_skips_hot_key_scan(spark):
    df = spark.range(1).select(raise_error("scanned").cast("long").alias("id"))
    assert "explode" not in get_physical_plan(balanced_lookup(df, spark.range(5), "id"))


def test_hot_key_is_spread_across_tasks_in_creditor_and_sale_joins(
    spark, skewed_dir, configured
):
    configured(NO_BROADCAST_OR_AQE_CONF)
    inputs = Inputs(spark, skewed_dir)
    registrations_df = market_registrations(inputs, DEFAULT_SETTINGS)
    unsalted_df = lookup(
        registrations_df,
        inputs.creditors.withColumnRenamed("tax_id", "creditor_id"),
        "creditor_id",
    )
    assert task_sizes(unsalted_df)[0] >= ROWS / 2
    with_creditor_df = with_creditor_name(registrations_df, inputs.creditors)
    for joined_df in (
        with_creditor_df,
        with_first_sale(registrations_df, inputs.dealer_sales, "dealer"),
    ):
        sizes = task_sizes(joined_df)
        assert sum(sizes) == ROWS and sizes[0] < 2 * ROWS / TASKS


def test_lookup_coverage_matches_reference_with_salted_joins(
    spark, awkward_dir, unaided
):
    assert_same_rows(
        lookup_coverage(spark, awkward_dir),
        run_reference_query("lookup_coverage", awkward_dir),
    )


def test_hot_token_edges_are_spread_across_tasks(spark, configured):
    configured(NO_BROADCAST_OR_AQE_CONF)
    edges_df = shared_token_edges(
        spark.range(ROWS).selectExpr("id node", "id % 2 * id token")
    )
    sizes = task_sizes(edges_df)
    assert sum(sizes) == ROWS / 2 - 1 and sizes[0] < 2 * ROWS / TASKS


def test_giant_component_contraction_is_spread_across_tasks(
    spark, configured, fullest_join_task
):
    configured(NO_BROADCAST_OR_AQE_CONF)
    # Even nodes form a single star graph; odd nodes form two-node components.
    edges_df = spark.range(2, ROWS).selectExpr("id node", "id % 2 * (id - 2) other")
    components_df = connected_components(edges_df.where("node % 4 != 1"))
    assert to_sorted_tuples(components_df) == [
        (n, n % 2 * (n - n % 4 + 1)) for n in range(ROWS)
    ]
    assert fullest_join_task() < 2 * ROWS / TASKS
