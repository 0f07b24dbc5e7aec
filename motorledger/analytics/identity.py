"""Entity resolution for lenders and vehicles whose ids or names have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    isnotnull,
    lit,
    nullif,
    trim,
    upper,
)

from motorledger.functions.text import normalize_key
from motorledger.operators.components import shared_token_edges, with_component
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.operators.skew import balanced_lookup
from motorledger.operators.stacking import union_tables
from motorledger.sources.inputs import Inputs


def lender_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group tax ids into connected components linked by shared current or former names.

    A lender can have several tax ids and change its name, so its size must be measured per group.
    """
    inputs = Inputs(spark, input_dir)
    lender_records = union_tables(
        inputs.creditors.select("tax_id", "entity", lit(0).alias("liens")),
        inputs.lessors.select("tax_id", "entity", lit(0).alias("liens")),
        inputs.lien_history.select("tax_id", "entity", lit(1).alias("liens")),
    ).where(isnotnull("tax_id"))
    name = nullif(trim(upper("entity")), lit("")).alias("name")
    names = materialize(
        lender_records.groupBy("tax_id", name).agg(F.sum("liens").alias("liens"))
    )
    edges = shared_token_edges(names.select("tax_id", "name").toDF("node", "token"))

    tax_ids = names.groupBy("tax_id").agg(F.sum("liens").alias("liens"))
    tax_ids = materialize(with_component(tax_ids, "tax_id", edges, "group_id"))
    groups = tax_ids.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("liens").alias("group_liens")
    )
    return lookup(tax_ids.drop("liens"), groups, "group_id")


def vehicle_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve sales records to physical vehicles using shared vehicle ids or chassis numbers.

    A correction changes only one of the two identifiers, so records must be linked transitively.
    """
    sales = materialize(
        Inputs(spark, input_dir).dealer_sales.select(
            "src_row",
            normalize_key("vehicle_id").alias("vehicle_key"),
            normalize_key(upper("vin")).alias("chassis"),
        )
    )
    edge_dfs = [
        shared_token_edges(sales.select("src_row", key_col).toDF("node", "token"))
        for key_col in ("vehicle_key", "chassis")
    ]
    sales = materialize(
        with_component(sales, "src_row", union_tables(*edge_dfs), "cluster_row")
    )
    clusters = sales.groupBy("cluster_row").agg(
        count("*").alias("cluster_size"),
        count_distinct("vehicle_key").alias("id_count"),
        count_distinct("chassis").alias("vin_count"),
    )
    return balanced_lookup(
        sales.select("src_row", "cluster_row"), clusters, "cluster_row"
    )
