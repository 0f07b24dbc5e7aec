"""Tests for analytics and legacy tables on small inputs with hand-computed expected results."""

from datetime import date

from motorledger.analytics.lending import lender_market_share
from motorledger.analytics.network import cohort_lien_curve
from motorledger.analytics.refinancing import lien_book_rollforward
from motorledger.analytics.volumes import working_day_pace
from motorledger.plans import period
from motorledger.quality.deliveries import delivery_log, report_revisions
from motorledger.settings import Settings
from motorledger.sources.inputs import Inputs
from tests.builders import make_records
from tests.comparing import to_sorted_tuples

LEGACY_SETTINGS = Settings(legacy=True)
FEB, MAR, APR, MAY, JUN = (date(2022, month, 1) for month in range(2, 7))


def make_2022_records(columns, *rows):
    return [
        {"reg_year": 2022, "cal_year": 2022, **row}
        for row in make_records(columns, *rows)
    ]


def test_pace_assigns_non_working_day_registrations_to_a_working_day(spark, inputs_of):
    calendar_rows = [(2, 1, 1), (2, 3, 1), (3, 1, 0), (3, 2, 1), (3, 4, 1), (3, 7, 1)]
    registration_rows = [(2, 1), (2, 2), (2, 20), (3, 1), (3, 2), (3, 7)]
    input_dir = inputs_of(
        work_calendar=make_2022_records(
            "cal_month cal_day is_working_day", *calendar_rows
        ),
        registrations=make_2022_records("reg_month reg_day", *registration_rows),
    )
    assert to_sorted_tuples(working_day_pace(spark, input_dir).drop("brand")) == [
        (date(2022, 2, 1), 1, 1, 1, None, 2.0),
        (date(2022, 2, 3), 2, 2, 3, None, 3.0),
        (date(2022, 3, 2), 1, 2, 2, 1, 6.0),
        (date(2022, 3, 4), 2, 0, 2, 3, 3.0),
        (date(2022, 3, 7), 3, 1, 3, None, 3.0),
    ]


def test_revisions_and_delivery_log_track_each_source_file(spark, inputs_of):
    rows = [("year", 2, "NO"), ("15.032022", 3, "SI"), ("15.032022", 3, "NO")]
    rows += [("31.032022", 2, "SI"), ("10.042022", 3, "NO")]
    input_dir = inputs_of(
        registrations=make_2022_records("src_file reg_month lien_1", *rows)
    )
    first_date = date(2022, 3, 15)
    second_date = date(2022, 3, 31)
    third_date = date(2022, 4, 10)
    assert to_sorted_tuples(report_revisions(spark, input_dir)) == [
        (first_date, FEB, 1, 0, 1),
        (first_date, MAR, 2, 1, 2),
        (second_date, FEB, 2, 1, 1),
        (second_date, MAR, 0, 0, -2),
        (third_date, FEB, 2, 1, 0),
        (third_date, MAR, 1, 0, 1),
    ]
    assert to_sorted_tuples(delivery_log(spark, input_dir)) == [
        ("10.042022", 1, third_date, APR, None, 0),
        ("15.032022", 2, first_date, MAR, "31.032022", 1),
        ("31.032022", 1, second_date, MAR, None, 0),
        ("year", 1, None, None, None, 0),
    ]


def test_cohort_curve_counts_each_vehicle_from_its_first_registration(spark, inputs_of):
    registration_rows = [
        ("A", 3, "NO"),
        ("A", 5, "SI"),
        ("A", 6, "SI"),
        (" B", 6, "SI"),
        ("C", 7, "SI"),
    ]
    input_dir = inputs_of(
        dealer_sales=make_records(
            "vehicle_id sale_month", *[(v, 4) for v in "ABCD"], ("A", 5)
        ),
        registrations=make_2022_records(
            "vehicle_id reg_month lien_1", *registration_rows
        ),
    )
    assert to_sorted_tuples(cohort_lien_curve(spark, input_dir)) == [
        (APR, 0, 4, 1, 0, 0.0),
        (APR, 1, 4, 1, 1, 0.25),
        (APR, 2, 4, 2, 2, 0.5),
    ]


def test_market_share_ranks_ties_equally_and_compares_with_previous_calendar_month(
    spark, inputs_of
):
    rows = [(2, 1, "NO")] * 3 + [(2, 2, "NO"), (3, 1, "NO"), (3, 9, "SI"), (5, 2, "NO")]
    liens = [
        {**row, "lien_1": "SI"}
        for row in make_2022_records("reg_month creditor_id leasing", *rows)
    ]
    input_dir = inputs_of(
        registrations=liens, creditors=make_records("tax_id entity", (1, "A"), (2, "B"))
    )
    assert to_sorted_tuples(lender_market_share(spark, input_dir).drop("brand")) == [
        (FEB, "A", 3, 0.75, 1, None),
        (FEB, "B", 1, 0.25, 2, None),
        (MAR, "A", 1, 0.5, 1, -0.25),
        (MAR, "LEASING NA", 1, 0.5, 1, 0.5),
        (MAY, "B", 1, 1.0, 1, None),
    ]


def test_rollforward_moves_refinanced_vehicle_to_new_lender(spark, inputs_of):
    liens = [("V", 4, 1), ("W", 4, 1), ("W", 5, 1), ("V", 6, 2), ("W", 7, 3)]
    input_dir = inputs_of(
        lien_history=make_2022_records("vehicle_id reg_month tax_id", *liens)
    )
    assert to_sorted_tuples(lien_book_rollforward(spark, input_dir)) == [
        (1, APR, 0, 2, 0, 0, 2, 1.0),
        (1, MAY, 2, 0, 0, 0, 2, 1.0),
        (1, JUN, 2, 0, 0, 1, 1, 0.5),
        (2, JUN, 0, 0, 1, 0, 1, 0.5),
    ]


def test_legacy_lien_check_matches_null_ids_and_classifies_leases_as_credit(
    spark, inputs_of
):
    input_dir = inputs_of(
        registrations=make_records("vehicle_id creditor_id", ("V", 1), (None, 2)),
        dealer_sales=make_records(
            "vehicle_id model_family", ("V", "a"), (None, "b"), ("X", "b")
        ),
        creditors=make_records("tax_id entity", (1, "Leasing A"), (2, "Banco B")),
    )
    counts_df = period.liens_by_family(Inputs(spark, input_dir), LEGACY_SETTINGS)
    assert to_sorted_tuples(
        counts_df, "model_family", "validated_lender", "validated_type", "units"
    ) == [
        ("A", "LEASING A", "CREDITO", 1),
        ("B", "BANCO B", "CREDITO", 1),
        ("B", "SIN PRENDA", "SIN PRENDA", 1),
    ]
