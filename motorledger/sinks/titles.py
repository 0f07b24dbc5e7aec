"""Column header mappings for exported workbooks, as expected by downstream dashboards."""

from motorledger.sources.layouts import DEALER_SALES, REGISTRATIONS, SITES, SheetLayout


def _source_headers(layout: SheetLayout) -> dict[str, str]:
    return {name: header for header, name in layout.by_header.items()}


_COMMON_HEADERS = _source_headers(REGISTRATIONS) | {
    "reg_year": "ANO_MATRICULA",
    "reg_date": "FC",
    "report_date": "FC",
    "lender": "NOM_ENTITY",
    "units": "CANTIDAD",
}

DAILY_HEADERS = {
    **_COMMON_HEADERS,
    **_source_headers(SITES),
    "vehicle_key": "ID_VEHICULO",
    "financed": "PRENDA1",
    "lien_2": "PRENDA2",
    "creditor_name": "ENTIDAD FINAL",
    "finance_type": "TIPO_FINC",
    "showroom": "SALA INFORME DIARIO",
    "site_id": "COD_BIR",
}
DEALER_DAILY_HEADERS = DAILY_HEADERS | {
    "showroom": "SALA.INFORME.DIARIO",
    "dealer": "CONCESIONARIO.INFORME.DIARIO",
}
SITE_DAILY_HEADERS = DAILY_HEADERS | {"units": "Q"}

PERIOD_HEADERS = _COMMON_HEADERS | {
    "lien_1": "PRENDA1",
    "creditor_name": "ENTIDAD FINAL_VF",
    "dealer": "CONCESIONARIO",
    "validated_lender": "ENTIDAD.QUE.FINANCIA.VAL.PRENDA",
    "validated_type": "TIPO.DE.FINANCIACION.VAL.PRENDA",
}
AUDIT_HEADERS = PERIOD_HEADERS | {"units": "n"}
LIEN_EXTRACT_HEADERS = PERIOD_HEADERS | {
    "creditor_id": "NIT",
    "reg_year": "AÑO_MATRICULA",
}
SALES_HEADERS = _source_headers(DEALER_SALES) | {
    "sale_year": "ANO_IMMAT",
    "month_text": "MES_MI",
    "showroom_upper": "SALA.INFORME.DIARIO",
    "dealer_upper": "CONCESIONARIO.INFORME.DIARIO",
}

LEDGER_HEADERS = _COMMON_HEADERS | {
    "lien_1": "PRENDA...24",
    "lien_2": "PRENDA...46",
    "tax_id": "NIT",
    "entity": "ENTIDAD.FINAL.VF",
}
