"""Synthetic tables dominated by edge cases: nulls, duplicates, ties, odd text and invalid dates.

Values are sampled from small pools so that keys collide often. The data is also skewed: one
vehicle accounts for a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from motorledger.sources.layouts import CREDITORS, DEALER_SALES, LESSORS, REGISTRATIONS
from tests.builders import build_sheet_grid, build_workbook, build_workbook_for_layout

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "ñ ",
    'a,"b"',
    "x\ny",
    "<&>",
    "_x0041_",
    "\N{AUTOMOBILE}",
    "ｚ",
]
VEHICLE_IDS = [f"V{n}" for n in range(90)] + ["V1"] * 50
VEHICLE_IDS += [
    None,
    None,
    "",
    "  ",
    " V2",
    "V\t3",
    "V\N{NO-BREAK SPACE}4",
    "V5\u3000",
    "v6",
]
TAX_IDS = [None, None, 0, -12, 112, 100, 101, 102, 103, 110, 201, 1001, 1105, 2**63 - 1]
ENTITY_NAMES = [
    None,
    "",
    "Banco A",
    "BANCO A",
    "Banco A ",
    "Leasing Ñu",
    "OTHER",
    "Caja é",
    "Zeta",
    "NA",
]
BRANDS = [
    None,
    "RENAULT",
    "RENAULT",
    "RENO",
    "renault",
    "KIA",
    "CAN AM",
    "CAN-AM",
    "A",
    "B",
    "",
]
SHOWROOMS = [
    None,
    "",
    "sala cúcuta",
    "SALA CUCUTA",
    "Sala Uno s.a.",
    "SALA UNO",
    "sala dos",
    "#",
]
SITE_IDS = [None, "01", "1", "02", "03", "04", "05", "06", "07", "08"]
FLAGS = ["SI", "SI", "SI", "NO", "NO", "NO", None, "si", "SI ", ""]
SOURCE_FILE_NAMES = [
    "registros 2021.xlsx",
    "31.022022.xlsx",
    "01.010999.xlsx",
    "28-Feb.xlsx",
    "31.012022.xlsx",
    "14.022022.xlsx",
    "28.022022.xlsx",
    "15.032022.xlsx",
    "15.032022_v2.xlsx",
    "10.052022.xlsx",
    "20.052022 é.xlsx",
    "31.052022.xlsx",
    "15.062022.xlsx",
]
MONTHS = [None, 0, 13, 12, 1, 2, 3, 3, 4, 5, 5, 6, 6]
YEARS = [None, 999, 2021, 2021, 2022, 2022, 2022, 2022, 2**31 - 1]

REGISTRATION_POOLS = {
    "src_file": SOURCE_FILE_NAMES,
    "vehicle_id": VEHICLE_IDS,
    "reg_year": YEARS,
    "reg_month": MONTHS,
    "reg_day": [None, 0, 1, 1, 2, 15, 15, 28, 30, 31, -(2**31)],
    "brand": BRANDS,
    "model_line": [None, "L1"],
    "model_family": [None, "f1", "F1"],
    "market_class": ["VP", "VP", "VP", "VU", "VU", "VU ", None],
    "fuel": [None, "GAS"],
    "service": [None, "público"],
    "department": [None, "Norte", "NORTE", "Sur á"],
    "sales_zone": [None, "z1", "Z1", "Z2"],
    "municipality": EDGE_CASE_STRINGS,
    "lien_1": FLAGS,
    "lien_2": FLAGS,
    "leasing": FLAGS,
    "creditor_id": TAX_IDS,
    "lessor_id": TAX_IDS,
    "remarks": EDGE_CASE_STRINGS,
}
SALE_POOLS = {
    "vehicle_id": VEHICLE_IDS,
    "vin": [None, "", "V7", "c 1", *(f"C{n}" for n in range(200))],
    "sale_year": YEARS,
    "sale_month": MONTHS,
    "brand": BRANDS,
    "model_family": [None, "f1", "F1"],
    "showroom": [*SHOWROOMS, "a showroom far from any site name", "sala tres"],
    "dealer": [None, "", "a/b", "A/B", "a.b", "../ñ", "unnamed"],
    "site_id": SITE_IDS,
    "channel": EDGE_CASE_STRINGS,
}
DICTIONARY_POOLS = {
    "tax_id": [None, 0, 100, 101, 102, 110, 112, 2**63 - 1],
    "entity": ENTITY_NAMES,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(count: int, **pools: list) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 5)
        return assign_random_src_rows(rows)

    def assign_random_src_rows(rows: list[dict]) -> list[dict]:
        src_rows = rng.sample(range(-5, 5 * len(rows)), len(rows))
        return [{**row, "src_row": src_row} for row, src_row in zip(rows, src_rows)]

    registrations = generate_rows(600, **REGISTRATION_POOLS)
    resent_rows = [
        {**row, "src_file": rng.choice(SOURCE_FILE_NAMES)}
        for row in registrations[:200]
    ]
    out_of_market_row = {"src_file": "30.062022.xlsx", "market_class": "PESADO"}
    days = [
        date(2021, 11, 1) + timedelta(days=n) for n in rng.choices(range(250), k=400)
    ]
    calendar = [(day.year, day.month, day.day) for day in days] + [
        (2022, 2, 30),
        (None, 1, 1),
    ]
    history_names = [*ENTITY_NAMES, *(f"Former {n}" for n in range(400))]

    def generate_inbox_file(index: int) -> dict:
        feed = rng.choice(["registrations", "registrations", "dealer_sales", "other"])
        layout, pools = rng.choice(
            [(DEALER_SALES, SALE_POOLS)] * (8 if feed == "dealer_sales" else 0)
            + [
                (
                    REGISTRATIONS,
                    REGISTRATION_POOLS | {"lessor_id": ["7-4", "7.0", "1.1E2", "7.5"]},
                )
            ]
        )
        content = build_workbook_for_layout(
            layout, generate_rows(rng.choice([0, 5, 20]), **pools)
        )
        return {
            "file_id": index - 3,
            "feed": feed,
            "folder": rng.choice(["office 1", "_office/ñ: 2"]),
            "file_name": rng.choice(
                [*SOURCE_FILE_NAMES, "15-Ene.xlsx", "31-apr.xlsx", "01-MAY", "~$x"]
            ),
            "modified_at": datetime(1990 + index, 1, 1, 0, 0, 0, 123456, timezone.utc),
            "content": rng.choice([content] * 8 + [b"", content[:-40]]),
        }

    def generate_lookup_workbook() -> bytes:
        pools = DICTIONARY_POOLS | {"tax_id": TAX_IDS}
        return build_workbook(
            {
                x.sheet: build_sheet_grid(x, generate_rows(10, **pools))
                for x in (LESSORS, CREDITORS)
            }
        )

    return {
        "registrations": assign_random_src_rows(
            [*registrations, *resent_rows, out_of_market_row]
        ),
        "dealer_sales": generate_rows(160, **SALE_POOLS),
        "lien_history": generate_rows(
            300,
            vehicle_id=VEHICLE_IDS,
            reg_year=YEARS,
            reg_month=MONTHS,
            brand=BRANDS,
            tax_id=[*TAX_IDS * 5, *range(300, 360)],
            entity=history_names,
        )
        + [{}],
        "creditors": [
            *generate_rows(16, **DICTIONARY_POOLS),
            {"src_row": -9, "entity": "No id"},
        ],
        "lessors": generate_rows(6, **DICTIONARY_POOLS),
        "sites": generate_rows(
            30,
            site_id=SITE_IDS,
            site_name=SHOWROOMS[:4],
            country=[None, "PERÚ"],
            city=[None, "C1", "C2"],
            longitude=[None, 181.0, 179.9, 179.9, -179.9, -180.0, -179.3],
            latitude=[None, 4.0, 4.0, 4.0, 4.3, 89.9, 90.0],
        ),
        "showroom_zones": generate_rows(
            14,
            showroom=SHOWROOMS,
            finance_zone=[None, "a", "A", "b"],
            market_type=[None, "u", "r"],
        ),
        "work_calendar": assign_random_src_rows(
            [
                {
                    **dict(zip(("cal_year", "cal_month", "cal_day"), date_parts)),
                    "is_working_day": rng.choice([1, 1, 1, 0, None]),
                    "day_note": rng.choice(EDGE_CASE_STRINGS),
                }
                for date_parts in calendar
            ]
        ),
        "name_aliases": [
            {"alias_kind": kind, "spelling": spelling, "canonical": canonical}
            for kind, spelling, canonical in [
                ("brand", "RENO", "RENAULT"),
                ("brand", "RENO", "KIA"),
                ("brand", "A", "B"),
                ("brand", "B", "NISSAN"),
                ("brand", "CAN AM", "CAN-AM"),
                ("showroom", "SALA UNO S.A.", "SALA UNO"),
                ("showroom", "SALA UNO S.A.", "SALA UNO"),
                ("showroom", "SALA UNO", "SALA CUCUTA"),
                ("zone", "SALA DOS", "SALA CUCUTA"),
                ("zone", "KIA", "NEVER A BRAND"),
            ]
        ],
        "inbox_workbooks": [generate_inbox_file(index) for index in range(40)],
        "lookup_files": [
            {"file_name": "b.xlsx", "content": generate_lookup_workbook()},
            {"file_name": "a.xlsx", "content": generate_lookup_workbook()},
            {"file_name": "cut.xlsx", "content": generate_lookup_workbook()[:200]},
            {
                "file_name": "_days.csv",
                "content": b"DIA;MES;ANO;HABIL;NOTA\n1;1;2023;x;\n",
            },
            {"file_name": "empty.csv", "content": b""},
        ],
    }
