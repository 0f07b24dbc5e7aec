"""Tests for the business rules on hand-written rows, in both corrected and legacy modes."""

from datetime import date

import pytest

from motorledger.plans import period
from motorledger.plans.dealers import recent_sales
from motorledger.plans.registrations import current_registrations
from motorledger.settings import Settings
from motorledger.sources.inputs import Inputs
from tests.builders import make_records
from tests.comparing import to_sorted_tuples

CORRECTED = Settings()
LEGACY = Settings(legacy=True)
MONTHLY = "31.032022.xlsx"
YEARLY = "registros 2021.xlsx"


@pytest.fixture
def inputs(spark, inputs_of):
    return lambda **tables: Inputs(spark, inputs_of(**tables))


def test_keeps_only_latest_file_per_selected_month(inputs):
    file_names = [
        YEARLY,
        "15.032022.xlsx",
        MONTHLY,
        "30.042022.xlsx",
        "30.042022_v2.xlsx",
    ]
    tables = inputs(registrations=[{"src_file": name} for name in file_names])

    def get_current_row_ids(periods):
        return to_sorted_tuples(
            current_registrations(tables, Settings(periods=periods)), "src_row"
        )

    assert get_current_row_ids(None) == [(1,), (3,), (5,)]
    assert get_current_row_ids((date(2022, 4, 1),)) == [(1,), (5,)]
    assert get_current_row_ids(()) == [(1,)]


def test_file_names_without_valid_date_are_treated_as_yearly(inputs):
    file_names = ["1999.xlsx", "20.032022.xlsx", "21.032022.xlsx", "31.022022.xlsx"]
    tables = inputs(registrations=[{"src_file": name} for name in file_names])
    actual = to_sorted_tuples(
        current_registrations(tables, CORRECTED), "src_row", "file_date"
    )
    assert actual == [(1, None), (3, date(2022, 3, 21)), (4, None)]


@pytest.mark.parametrize(
    ("settings", "lenders"),
    [
        (CORRECTED, ["LEASING Banco A", "Renting B", "Renting B", "Banco A"]),
        (LEGACY, ["LEASING Banco A", "Banco A", "NO_INFO", "Banco A"]),
    ],
)
def test_lender_is_resolved_from_creditor_and_lessor_lookups(inputs, settings, lenders):
    rows = [("SI", "NO", 1), ("SI", "SI", 2), ("SI", "NO", 2), ("NO", "SI", 2)]
    tables = inputs(
        registrations=make_records("leasing lien_1 creditor_id", *rows),
        creditors=make_records("tax_id entity", (1, "Banco A"), (2, "Banco A")),
        lessors=make_records("tax_id entity", (2, "Renting B")),
    )
    actual = to_sorted_tuples(
        period.lien_extract(tables, settings), "src_row", "lender"
    )
    assert actual == list(enumerate(lenders, start=1))


# Fields: lien flag, leasing flag, holder tax ID, corrected route, legacy monthly and yearly routes.
ROUTING_CASES = [
    ("SI", "SI", "1", "lien", "lien lease", "lien lease"),
    ("SI", "NO", "1", "lien", "lien", "lien"),
    ("SI", None, "1", "lien", "lien", "lien unknown"),
    ("NO", "SI", "2", "lease", "lease", "lease"),
    ("NO", "NO", "", "other", "other", "other"),
    ("NO", None, None, "unknown", "", "unknown"),
    (None, "SI", "2", "lease", "lease", "lease unknown"),
    (None, "NO", None, "unknown", "", "unknown"),
    (None, None, None, "unknown", "", "unknown"),
]


@pytest.mark.parametrize(
    ("settings", "lease_type"), [(CORRECTED, "LEASING"), (LEGACY, "CREDITO")]
)
def test_lien_validation_prefers_monthly_rows(inputs, settings, lease_type):
    tables = inputs(
        dealer_sales=[{"vehicle_id": vehicle_id} for vehicle_id in ("A", "B", " A")],
        registrations=make_records(
            "vehicle_id src_file creditor_id",
            ("A", YEARLY, 2),
            ("A", MONTHLY, 1),
            ("B", YEARLY, 2),
        ),
        creditors=make_records("tax_id entity", (1, "Banco A"), (2, "Leasing C")),
    )
    validated_df = period.validated_sales(tables, settings)
    assert to_sorted_tuples(
        validated_df, "src_row", "lien_status", "validated_lender", "validated_type"
    ) == [
        (1, "CON PRENDA", "BANCO A", "CREDITO"),
        (2, "CON PRENDA", "LEASING C", lease_type),
        (3, "SIN PRENDA", "SIN PRENDA", "SIN PRENDA"),
    ]


@pytest.mark.parametrize(
    ("settings", "first"),
    [
        (Settings(as_of=date(2022, 3, 31)), (2022, 3)),
        (Settings(as_of=date(2022, 3, 1)), (2022, 1)),
        (Settings(as_of=date(2023, 2, 15)), (2023, 1)),
        (Settings(as_of=date(2023, 2, 15), legacy=True), (2022, 1)),
    ],
)
def test_recent_sales_span_cutoff_month_to_year_end(inputs, settings, first):
    months = [(year, month) for year in (2022, 2023) for month in range(1, 13)]
    sales_df = inputs(
        dealer_sales=make_records("sale_year sale_month", *months)
    ).dealer_sales
    recent_months = to_sorted_tuples(
        recent_sales(sales_df, settings), "sale_year", "sale_month"
    )
    assert (recent_months[0], recent_months[-1]) == (first, (first[0], 12))
