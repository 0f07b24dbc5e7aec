"""Refinancing analytics based on the lien history.

Liens are first deduplicated to one per vehicle and month. Per-vehicle windows therefore process at
most one row per calendar month, even if a placeholder id accounts for a third of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lit,
    sequence,
    stack,
    upper,
    when,
)

from motorledger.functions.dates import months_apart
from motorledger.functions.text import uppercase_columns
from motorledger.maintenance.timeline import (
    current_lien_events,
    historical_lien_events,
    build_holder_intervals,
)
from motorledger.operators.grouping import count_by
from motorledger.operators.joins import lookup
from motorledger.operators.markov import stationary_distribution
from motorledger.operators.scratch import materialize
from motorledger.operators.stacking import union_tables
from motorledger.plans.registrations import with_vehicle_period
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def get_holder_transitions(history: DataFrame, holder_col: str) -> DataFrame:
    """Return each vehicle's monthly ``holder``, its ``previous`` holder and the ``months`` elapsed.

    If a month has several holders, the minimum is used. ``previous`` is null for a vehicle's first
    lien.
    """
    liens = (
        with_vehicle_period(history)
        .select("vehicle_key", "reg_period", holder_col)
        .dropna()
    )
    monthly_holders = liens.groupBy("vehicle_key", "reg_period").agg(
        F.min(holder_col).alias("holder")
    )
    vehicle_window = Window.partitionBy("vehicle_key").orderBy("reg_period")
    return monthly_holders.select(
        lag("holder").over(vehicle_window).alias("previous"),
        "holder",
        months_apart(lag("reg_period").over(vehicle_window), "reg_period").alias(
            "months"
        ),
    )


def lender_switch_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the lender transition matrix for refinanced vehicles, with mean months between liens."""
    history = Inputs(spark, input_dir).lien_history.withColumns(
        uppercase_columns("entity")
    )
    transitions = get_holder_transitions(history, "entity").dropna()
    transitions = transitions.withColumnsRenamed(
        {"previous": "from_entity", "holder": "to_entity"}
    )
    matrix = materialize(
        transitions.groupBy("from_entity", "to_entity").agg(
            count("*").alias("moves"), avg("months").alias("mean_months")
        )
    )
    outflows = matrix.groupBy("from_entity").agg(F.sum("moves").alias("outflow"))
    share = (col("moves") / col("outflow")).alias("share_of_outflow")
    return lookup(matrix, outflows, "from_entity").select(*matrix.columns, share)


def lender_long_run_share(
    spark: SparkSession, input_dir: str, refinanced_share: float = 0.85
) -> DataFrame:
    """Estimate each holder's steady-state share of liens from historical refinancing flows.

    At each step of the Markov chain, ``refinanced_share`` of a holder's liens follow the historical
    transitions. The rest end and are replaced by new vehicles, distributed by ``entry_share``.
    """
    transitions = get_holder_transitions(
        Inputs(spark, input_dir).lien_history, "tax_id"
    )
    counts = materialize(count_by(transitions, "previous", "holder", name="liens"))
    first_liens = F.sum(when(isnull("previous"), col("liens")).otherwise(0))
    entry_shares = counts.groupBy("holder").agg(first_liens.alias("vehicles"))
    entry_shares = entry_shares.select(
        "holder", col("vehicles") / counts.agg(first_liens).scalar()
    )
    shares = stationary_distribution(
        entry_shares.toDF("node", "entry"),
        counts.dropna().toDF("node", "other", "weight"),
        damping=refinanced_share,
    )
    return shares.toDF("tax_id", "entry_share", "long_run_share")


def lien_book_rollforward(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a monthly roll-forward of each holder's lien book through the ``as_of`` month.

    Each book starts at the holder's first month. Lien releases are not recorded, so a vehicle stays
    in a book until it transfers to another holder, when it counts as ``lost`` for the old holder
    and ``won`` for the new one. Balances are running sums of the monthly movements, which avoids
    exploding each vehicle into one row per month held.
    """
    inputs = Inputs(spark, input_dir)
    as_of_month = settings.as_of.replace(day=1)
    intervals = build_holder_intervals(
        union_tables(
            historical_lien_events(inputs), current_lien_events(inputs, settings)
        )
    )
    inflow_type = when(col("spell_no") == 1, "new_vehicles").otherwise("won")
    interval_events = stack(lit(2), "valid_from", inflow_type, "valid_to", lit("lost"))
    movements = intervals.select("tax_id", interval_events.alias("book_month", "kind"))
    movement_types = ["new_vehicles", "won", "lost"]
    keys = ["tax_id", "book_month"]
    count_exprs = [count_if(col("kind") == kind).alias(kind) for kind in movement_types]
    movements_to_date = movements.where(col("book_month") <= as_of_month)
    counts = materialize(movements_to_date.groupBy(*keys).agg(*count_exprs))

    month_range = sequence(
        F.min("book_month"), lit(as_of_month), expr("INTERVAL 1 MONTH")
    )
    month_spine = counts.groupBy("tax_id").agg(explode(month_range).alias("book_month"))
    net_change = col("new_vehicles") + col("won") - col("lost")
    closing = F.sum(net_change).over(Window.partitionBy("tax_id").orderBy("book_month"))
    balances = (
        lookup(month_spine, counts, keys)
        .fillna(0, movement_types)
        .withColumn("closing", closing)
    )
    market_totals = balances.groupBy("book_month").agg(F.sum("closing").alias("market"))
    opening = col("closing") - net_change
    share = col("closing") / col("market")
    return lookup(balances, market_totals, "book_month").select(
        *keys,
        opening.alias("opening"),
        *movement_types,
        "closing",
        share.alias("book_share"),
    )


def build_vehicle_sketches(history: DataFrame) -> DataFrame:
    """Return the lien count and a HyperLogLog ``sketch`` of vehicles per lender and year."""
    liens = with_vehicle_period(history).dropna(subset=["vehicle_key", "reg_year"])
    return liens.groupBy(upper("entity").alias("entity"), "reg_year").agg(
        count("*").alias("liens"),
        hll_sketch_agg("vehicle_key", HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct vehicles per lender using only the sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("entity").orderBy("reg_year")
    )
    return sketches.select(
        "entity",
        "reg_year",
        "liens",
        hll_sketch_estimate("sketch").alias("vehicles"),
        hll_sketch_estimate(cumulative_sketch).alias("vehicles_to_date"),
    )


def approx_distinct_vehicles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per lender and year, and estimate distinct financed vehicles."""
    store = Store(spark, output_dir)
    with store.release() as release:
        sketches = build_vehicle_sketches(Inputs(spark, input_dir).lien_history)
        release.replace("vehicle_summaries", sketches)
    return estimate_distinct_vehicles(store.read("vehicle_summaries"))
