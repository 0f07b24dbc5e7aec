"""Declared schemas of the input tables.

``src_row`` is a row's unique position in its table's load order. Throughout the library, the
*first* row means the one with the lowest ``src_row``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
LINEAGE_COLUMNS = ("src_row", "src_file")
# Holds raw file values that map to no declared column, as sorted (name, text) pairs. Unlike a
# map, these can be compared and hashed like any other column.
EXTRAS_COLUMN = "extras"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


REGISTRATIONS = _build_schema(
    src_row=LONG,
    src_file=TEXT,
    vehicle_id=TEXT,
    reg_year=INT,
    reg_month=INT,
    reg_day=INT,
    brand=TEXT,
    model_line=TEXT,
    model_family=TEXT,
    market_class=TEXT,
    fuel=TEXT,
    service=TEXT,
    segment=TEXT,
    department=TEXT,
    sales_zone=TEXT,
    emission_level=TEXT,
    municipality=TEXT,
    lien_1=TEXT,
    lien_2=TEXT,
    leasing=TEXT,
    creditor_id=LONG,
    lessor_id=LONG,
    model_year=TEXT,
    engine_cc=TEXT,
    color=TEXT,
    remarks=TEXT,
)
DEALER_SALES = _build_schema(
    src_row=LONG,
    src_file=TEXT,
    vehicle_id=TEXT,
    vin=TEXT,
    sale_year=INT,
    sale_month=INT,
    brand=TEXT,
    model_family=TEXT,
    sales_zone=TEXT,
    showroom=TEXT,
    dealer=TEXT,
    site_id=TEXT,
    channel=TEXT,
)
LIEN_HISTORY = _build_schema(
    vehicle_id=TEXT, reg_year=INT, reg_month=INT, brand=TEXT, tax_id=LONG, entity=TEXT
)
LENDER_DICTIONARY = _build_schema(
    src_row=LONG,
    tax_id=LONG,
    check_digit=INT,
    legal_name=TEXT,
    short_name=TEXT,
    entity_kind=TEXT,
    entity=TEXT,
)
SITES = _build_schema(
    src_row=LONG,
    site_id=TEXT,
    site_name=TEXT,
    country=TEXT,
    city=TEXT,
    longitude=DOUBLE,
    latitude=DOUBLE,
)
SHOWROOM_ZONES = _build_schema(showroom=TEXT, finance_zone=TEXT, market_type=TEXT)
WORK_CALENDAR = _build_schema(
    src_row=LONG,
    cal_day=INT,
    cal_month=INT,
    cal_year=INT,
    is_working_day=INT,
    day_note=TEXT,
)
NAME_ALIASES = _build_schema(
    src_row=LONG, alias_kind=TEXT, spelling=TEXT, canonical=TEXT
)
INBOX_WORKBOOKS = _build_schema(
    file_id=LONG,
    feed=TEXT,
    folder=TEXT,
    file_name=TEXT,
    modified_at=TimestampType(),
    content=BinaryType(),
)
LOOKUP_FILES = _build_schema(file_name=TEXT, content=BinaryType())

SCHEMAS = {
    "registrations": REGISTRATIONS,
    "dealer_sales": DEALER_SALES,
    "lien_history": LIEN_HISTORY,
    "creditors": LENDER_DICTIONARY,
    "lessors": LENDER_DICTIONARY,
    "sites": SITES,
    "showroom_zones": SHOWROOM_ZONES,
    "work_calendar": WORK_CALENDAR,
    "name_aliases": NAME_ALIASES,
    "inbox_workbooks": INBOX_WORKBOOKS,
    "lookup_files": LOOKUP_FILES,
}
REPORT_INPUTS = tuple(
    name for name, schema in SCHEMAS.items() if "content" not in schema.names
)
# These tables may have additional columns, which pass through to reports that output full rows.
EXTENSIBLE_TABLES = ("registrations", "dealer_sales", "sites", "work_calendar")


def data_columns(schema: StructType) -> list[str]:
    """Return the schema's column names, excluding the lineage columns."""
    return [name for name in schema.names if name not in LINEAGE_COLUMNS]
