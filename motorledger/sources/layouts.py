"""Map workbook columns to table columns and convert cell text to typed rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_union,
    arrays_zip,
    coalesce,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from motorledger.functions.numbers import parse_finite_double, parse_integer
from motorledger.schemas import (
    EXTRAS_COLUMN,
    LENDER_DICTIONARY,
    SCHEMAS,
    TEXT,
    data_columns,
)

OK, BAD_HEADER = "ok", "bad_header"


@dataclass(frozen=True)
class SheetLayout:
    """Column mapping for one input table. Its methods operate on blocks from ``decode_sheets``.

    Attributes:
        table: The target table.
        sheet: The sheet name, a name prefix followed by ``*``, or None for the first sheet.
        by_header: Columns matched by exact header; the leftmost is used if there are duplicates.
        by_position: Columns matched by 1-based position, as their header is garbled or duplicated.
        anchors: Headers that must appear at a given position for ``by_position`` to be trusted.
        by_prefix: Columns matched by prefix, as their header varies between teams. Exactly one
            distinct header must match.
        optional: Headers that may be missing, in which case their columns are null.
    """

    table: str
    sheet: str | None
    by_header: Mapping[str, str] = field(default_factory=dict)
    by_position: Mapping[int, str] = field(default_factory=dict)
    anchors: Mapping[int, str] = field(default_factory=dict)
    by_prefix: Mapping[str, str] = field(default_factory=dict)
    optional: Collection[str] = ()

    @property
    def types(self) -> dict[str, DataType]:
        """The source data columns and their types, in schema order."""
        schema = SCHEMAS[self.table]
        return {name: schema[name].dataType for name in data_columns(schema)}

    def places(self) -> dict[str, Column]:
        """Return each column's 1-based position in ``header``, or 0 or null if it is missing."""
        positions = {name: lit(position) for position, name in self.by_position.items()}
        headers = [
            *self.by_header.items(),
            *((_unique_header_with_prefix(p), n) for p, n in self.by_prefix.items()),
        ]
        return positions | {
            n: array_position("header", text).cast("int") for text, n in headers
        }

    def missing_headers(self) -> Column:
        """Return a sorted array of the required headers that are missing or misplaced."""
        required = lit(
            [header for header in self.by_header if header not in self.optional]
        )
        mismatched = [
            when(_unique_header_with_prefix(prefix).isNull(), prefix)
            for prefix in self.by_prefix
        ]
        for position, header in self.anchors.items():
            mismatched.append(
                when(~get("header", position - 1).eqNullSafe(header), header)
            )
        missing = array_except(required.cast("array<string>"), "header")
        mismatched = array_compact(array(*mismatched).cast("array<string>"))
        return sort_array(array_union(missing, mismatched))

    def mapped_name(self, column_no: Column) -> Column:
        """Return the table column mapped to the sheet column at ``column_no``, or null."""
        return coalesce(
            *[
                when(column_no == position, name)
                for name, position in self.places().items()
            ]
        )

    def extra_names(self) -> Column:
        """Return the deduplicated headers, with null for each one mapped to a table column."""
        mapped_positions = array_compact(array(*self.places().values()))
        header = F.col("header")
        return transform(
            deduplicate_headers(header),
            lambda name, index: when(
                ~array_contains(mapped_positions, index + 1), name
            ),
        )

    def typed_rows(
        self, blocks_df: DataFrame, *passthrough_cols: str, extras: bool = False
    ) -> DataFrame:
        """Explode blocks into rows with ``passthrough_cols``, ``sheet_row`` and the table's columns.

        A cell that fails conversion becomes null and is listed in the ``failed_cells`` array. With
        ``extras``, the non-null cells of unmapped columns are collected in one additional column.
        Headers are resolved once per block rather than once per row.
        """
        index_cols = {name: position - 1 for name, position in self.places().items()}
        value_cols = [get("cells", name).alias(name) for name in self.types]
        if extras:
            index_cols[EXTRAS_COLUMN] = self.extra_names()
            pairs = arrays_zip(EXTRAS_COLUMN, "cells").cast(
                "array<struct<name:string,text:string>>"
            )
            non_null_pairs = F.filter(
                pairs, lambda x: x["name"].isNotNull() & x["text"].isNotNull()
            )
            value_cols.append(sort_array(non_null_pairs).alias(EXTRAS_COLUMN))
        indexed_df = blocks_df.select(
            *passthrough_cols,
            "rows",
            *[col.alias(name) for name, col in index_cols.items()],
        )
        raw_df = indexed_df.select("*", inline("rows")).select(
            *passthrough_cols, "sheet_row", *value_cols
        )
        numeric_types = {
            name: data_type
            for name, data_type in self.types.items()
            if data_type != TEXT
        }
        converted_df = raw_df.withColumns(
            {f"_{name}": F.col(name) for name in numeric_types}
            | {
                name: _to_number(F.col(name), data_type)
                for name, data_type in numeric_types.items()
            }
        )
        failures = [
            when(isnull(name) & isnotnull(f"_{name}"), _failed_cell(name))
            for name in numeric_types
        ]
        failed_cells = array(*failures).cast(
            "array<struct<column_name:string,cell_text:string>>"
        )
        return converted_df.select(
            *raw_df.columns, array_compact(failed_cells).alias("failed_cells")
        )


def with_status(blocks_df: DataFrame, missing_headers: Column) -> DataFrame:
    """Add ``missing_headers`` and the ``status`` of each block's file; only ``ok`` is accepted."""
    checked_df = blocks_df.withColumn(
        "missing_headers", when(isnull("problem"), missing_headers)
    )
    header_status = when(size("missing_headers") > 0, BAD_HEADER).otherwise(OK)
    return checked_df.withColumn("status", coalesce("problem", header_status))


def deduplicate_headers(header: Column) -> Column:
    """Make headers unique by appending ``...`` and the 1-based position to duplicates and nulls."""

    def make_unique(text: Column, index: Column) -> Column:
        occurs_once = size(array_remove(header, text)) == size(header) - 1
        suffixed = concat_ws("", text, lit("..."), (index + 1).cast("string"))
        return when(text.isNotNull() & occurs_once, text).otherwise(suffixed)

    return transform(header, make_unique)


def _to_number(text: Column, data_type: DataType) -> Column:
    return (
        parse_integer(text, data_type)
        if isinstance(data_type, IntegralType)
        else parse_finite_double(text)
    )


def _unique_header_with_prefix(prefix: str) -> Column:
    """Return the header starting with ``prefix``, or null unless exactly one distinct one does."""
    matches = array_distinct(F.filter("header", lambda text: text.startswith(prefix)))
    return when(size(matches) == 1, matches[0])


def _failed_cell(name: str) -> Column:
    return struct(lit(name).alias("column_name"), F.col(f"_{name}").alias("cell_text"))


# Sheet names, headers and column positions of the source workbooks, as delivered by the offices.
REGISTRATIONS = SheetLayout(
    table="registrations",
    sheet="Industria",
    by_header={
        "ID_VEHICULO": "vehicle_id",
        "MES_MATRICULA": "reg_month",
        "DIA MI": "reg_day",
        "MARCA": "brand",
        "LINEA": "model_line",
        "FAMILIA": "model_family",
        "MTM": "market_class",
        "COMBUSTIBLE": "fuel",
        "SERVICIO": "service",
        "SEGMENTO": "segment",
        "DEPARTAMENTO": "department",
        "ZONA": "sales_zone",
        "NIVEL_EMISIONES": "emission_level",
        "MUNICIPIO": "municipality",
        "LEASING": "leasing",
        "ACREEDOR": "creditor_id",
        "NIT_LEASING": "lessor_id",
        "MODELO": "model_year",
        "CILINDRAJE": "engine_cc",
        "COLOR": "color",
        "OBSERVACIONES": "remarks",
    },
    by_position={2: "reg_year", 24: "lien_1", 46: "lien_2"},
    anchors={24: "PRENDA", 46: "PRENDA"},
)
DEALER_SALES = SheetLayout(
    table="dealer_sales",
    sheet="MAT.*",
    by_header={
        "CONSECUTIVO": "vehicle_id",
        "VIN": "vin",
        "MES MI": "sale_month",
        "MARCA": "brand",
        "FAMILIA": "model_family",
        "ZONA": "sales_zone",
        "SALA INFORME DIARIO": "showroom",
        "CONCESIONARIO INFORME DIARIO": "dealer",
        "COD_BIR": "site_id",
        "CANAL": "channel",
    },
    by_position={3: "sale_year"},
)
_DICTIONARY_POSITIONS = dict(enumerate(data_columns(LENDER_DICTIONARY), start=1))
CREDITORS = SheetLayout(
    "creditors", "Homologacion Prenda", by_position=_DICTIONARY_POSITIONS
)
LESSORS = SheetLayout(
    "lessors", "Homologacion Leasing Renting", by_position=_DICTIONARY_POSITIONS
)
LIEN_HISTORY = SheetLayout(
    table="lien_history",
    sheet="Prenda MI",
    by_header={
        "CONSECUTIVO": "vehicle_id",
        "AÑO INSCRIPCION PRENDA": "reg_year",
        "MES INSCRIPCION PRENDA": "reg_month",
        "MARCA": "brand",
        "NIT": "tax_id",
        "ENTIDAD FINAL": "entity",
    },
)
SITES = SheetLayout(
    table="sites",
    sheet="ID.SITIO",
    by_header={
        "ID Sitio": "site_id",
        "Nombre Sitio": "site_name",
        "Pais": "country",
        "Ciudad": "city",
        "LONGITUDE": "longitude",
        "LATITUDE": "latitude",
    },
)
SHOWROOM_ZONES = SheetLayout(
    table="showroom_zones",
    sheet=None,
    by_header={"SALA REPORTES": "showroom", "TIPO DE MERCADO": "market_type"},
    by_prefix={"ZONA": "finance_zone"},
)
NAME_ALIASES = SheetLayout(
    table="name_aliases",
    sheet=None,
    by_prefix={"TIP": "alias_kind", "VAR": "spelling", "NOM": "canonical"},
)
WORK_CALENDAR = SheetLayout(
    table="work_calendar",
    sheet=None,
    by_header={
        "DIA": "cal_day",
        "MES": "cal_month",
        "ANO": "cal_year",
        "HABIL": "is_working_day",
        "NOTA": "day_note",
    },
    optional=("HABIL", "NOTA"),
)
