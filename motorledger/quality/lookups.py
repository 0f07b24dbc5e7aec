"""Coverage and conflict checks for the manually maintained lookup tables, with suggested fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    overlay,
    sequence,
    size,
    sort_array,
    transform,
    upper,
    when,
)

from motorledger.functions.flags import is_lease, is_yes
from motorledger.functions.text import normalize_name
from motorledger.operators.grouping import count_by, sum_units
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.operators.skew import balanced_lookup
from motorledger.operators.spelling import fuzzy_match_names
from motorledger.operators.stacking import union_tables
from motorledger.plans.aliases import alias_brands, canonicalize_showrooms
from motorledger.plans.dealers import first_sales
from motorledger.plans.lenders import (
    deduplicate_lender_names,
    with_creditor_name,
    with_lessor_name,
    filter_unmapped_creditors,
)
from motorledger.plans.registrations import current_registrations
from motorledger.plans.workdays import with_calendar
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sources.inputs import Inputs

# Midpoint between 1/200 of the rows (ids above must be reported) and 1/400 (ids below must not).
HEAVY_HITTER_SHARE = 3 / 800
# A sketch that tracks this many ids has an error below 1/4000 of the row count.
MAX_TRACKED_IDS = 10_000


def lookup_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each lookup's monthly hit rate over the rows that require it."""
    inputs = Inputs(spark, input_dir)
    match_flag = lit(True)
    sites = inputs.sites.select("site_id", match_flag.alias("has_site")).distinct()
    sales = first_sales(inputs.dealer_sales, "site_id").withColumn(
        "has_sale", match_flag
    )
    is_network_brand = col("brand") == settings.network_brand
    registrations = (
        current_registrations(inputs, settings)
        .transform(alias_brands, inputs.name_aliases)
        .transform(with_creditor_name, inputs.creditors)
        .transform(with_lessor_name, inputs.lessors)
    )
    # Only the network brand is joined on vehicle key, so pre-aggregate all other rows.
    counts = count_by(
        registrations,
        "reg_period",
        "reg_date",
        when(is_network_brand, col("vehicle_key")).alias("vehicle_key"),
        is_network_brand.alias("own_brand"),
        when(is_yes("lien_1"), isnotnull("creditor_name")).alias("creditor"),
        when(is_lease(), isnotnull("lessor_name")).alias("lessor"),
    )
    # Join sites to sales first; otherwise unsold vehicles would skew the join on a null site_id.
    counts = lookup(counts, balanced_lookup(sales, sites, "site_id"), "vehicle_key")
    hits = with_calendar(
        counts, inputs.work_calendar.withColumn("has_day", match_flag)
    ).select(
        "reg_period",
        "units",
        "creditor",
        "lessor",
        when(col("own_brand"), isnotnull("has_sale")).alias("sale"),
        when(col("has_sale"), isnotnull("has_site")).alias("site"),
        isnotnull("has_day").alias("calendar"),
    )
    return (
        hits.unpivot(["reg_period", "units"], None, "lookup_name", "hit")
        .where(isnotnull("hit"))
        .groupBy("reg_period", "lookup_name")
        .agg(
            F.sum("units").alias("due_rows"),
            F.sum(when(col("hit"), col("units")).otherwise(0)).alias("hit_rows"),
        )
        .withColumn("hit_rate", col("hit_rows") / col("due_rows"))
    )


def dictionary_conflicts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List tax ids with conflicting names in a lender dictionary, and the affected row counts."""
    inputs = Inputs(spark, input_dir)
    keys = ["dictionary", "tax_id"]
    entries = union_tables(
        inputs.creditors.withColumn("dictionary", lit("creditors")),
        inputs.lessors.withColumn("dictionary", lit("lessors")),
    )
    used_name = min_by("entity", "src_row")
    shadowed_names = array_except(collect_set("entity"), array(used_name))
    names_by_id = entries.groupBy(*keys).agg(
        used_name.alias("used_name"),
        sort_array(shadowed_names).alias("shadowed_names"),
        count("*").alias("row_count"),
        (used_name.isNotNull() & bool_or(isnull("entity"))).alias("shadows_null"),
    )
    has_conflict = (size("shadowed_names") > 0) | col("shadows_null")
    conflicts = names_by_id.where(isnotnull("tax_id") & has_conflict).drop(
        "shadows_null"
    )

    lender_ids = current_registrations(inputs, settings).select(
        col("creditor_id").alias("creditors"), col("lessor_id").alias("lessors")
    )
    usage_counts = count_by(lender_ids.unpivot([], None, *keys), *keys)
    return conflicts.join(usage_counts, keys, "left").fillna({"units": 0})


def unknown_creditor_rows(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return current registrations whose non-null creditor id has no name in the dictionary."""
    df = current_registrations(inputs, settings).where(isnotnull("creditor_id"))
    return filter_unmapped_creditors(df, inputs.creditors)


def suggest_creditor_matches(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest lenders for unmapped ids that have a trailing check digit or one wrong digit.

    Ids that differ at one position become equal when that position is masked. The search is
    therefore an equi-join with at most eleven ids per join key on either side.
    """
    inputs = Inputs(spark, input_dir)
    raw_id = col("creditor_id").cast("string")
    known_id = col("tax_id").cast("string")
    truncated_id = left(raw_id, length(raw_id) - 1)
    unmapped = count_by(unknown_creditor_rows(inputs, settings), "creditor_id")
    unmapped = unmapped.withColumn(
        "probe", explode(array_append(_wildcard_variants(raw_id), truncated_id))
    )
    known = deduplicate_lender_names(inputs.creditors).dropna()
    known = known.withColumn(
        "probe", explode(array_append(_wildcard_variants(known_id), known_id))
    )
    return unmapped.join(known, "probe").select(
        "creditor_id",
        col("tax_id").alias("suggested_tax_id"),
        col("entity").alias("suggested_name"),
        when(truncated_id == known_id, "check_digit")
        .otherwise("one_digit")
        .alias("match_kind"),
        "units",
        count("*").over(Window.partitionBy("creditor_id")).alias("candidates"),
    )


def suggest_showroom_aliases(
    spark: SparkSession, input_dir: str, max_distance: int = 8
) -> DataFrame:
    """Suggest the closest site name for each unmatched showroom spelling.

    Suggestions need manual review, because some valid aliases map a showroom to a different name.
    Matching ignores accents, spaces and punctuation.
    """
    inputs = Inputs(spark, input_dir)
    site_names = (
        inputs.sites.select(upper("site_name").alias("suggestion")).dropna().distinct()
    )
    sale_counts = canonicalize_showrooms(
        count_by(inputs.dealer_sales, "showroom").dropna(), inputs.name_aliases
    )
    spellings = sum_units(sale_counts, col("showroom").alias("spelling"))
    unmatched = spellings.join(
        site_names, col("spelling") == col("suggestion"), "left_anti"
    )
    unmatched = materialize(unmatched.withColumn("text", normalize_name("spelling")))
    candidates = materialize(
        site_names.select(normalize_name("suggestion"), "suggestion").toDF(
            "name", "label"
        )
    )
    matches = fuzzy_match_names(unmatched.select("text"), candidates, max_distance)
    suggestion = col("label").alias("suggestion")
    return lookup(unmatched, matches, "text").select(
        "spelling", "units", suggestion, "distance"
    )


def approx_top_unmapped(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the unmapped creditors that are frequent enough to be worth a dictionary entry.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of private lenders and
    typos is never shuffled. The estimation error is at most 1/400 of ``unmapped_total``.
    """
    unmapped = unknown_creditor_rows(Inputs(spark, input_dir), settings)
    top_k = int(2 / HEAVY_HITTER_SHARE)
    summary = unmapped.agg(
        expr(f"approx_top_k(creditor_id, {top_k}, {MAX_TRACKED_IDS})").alias("top"),
        count("*").alias("unmapped_total"),
    )
    is_heavy_hitter = (
        col("estimated_units") > col("unmapped_total") * HEAVY_HITTER_SHARE
    )
    top_creditors = inline("top").alias("creditor_id", "estimated_units")
    return summary.select(top_creditors, "unmapped_total").where(is_heavy_hitter)


def _wildcard_variants(text: Column) -> Column:
    """Return one variant of ``text`` per position, with that character replaced by an asterisk."""
    positions = sequence(lit(1), length(text))
    return transform(positions, lambda pos: overlay(text, lit("*"), pos))
