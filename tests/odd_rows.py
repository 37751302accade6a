"""Edge-case rows that the tests append to the smallest dataset. All values, including PII, are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from policymill.profiles import NUMBER_TYPES
from policymill.schema import DATE_COLUMNS
from tests.support import message, make_policy

# One of the ten days skipped by the Julian-to-Gregorian calendar cutover.
_CALENDAR_GAP_DATE = "1582-10-10"

_EDGE_CASE_DATES = [
    *(
        "0001-01-01",
        "01/01/0000",
        "31/12/9999",
        _CALENDAR_GAP_DATE,
        "29/02/2023",
        "29/02/2024",
        "12/25/2015",
        "13/13/2015",
    ),
    *(
        "5/1/15",
        "2015-1-5 3:4:5",
        "2015-01-05 24:00:00",
        "2015-01-05 23:59:60",
        "2015-01-05 1:2:3.1234567",
    ),
    *(
        "MAY 5 2020",
        "5 sept 2020",
        "31 june 2020",
        "2020-01-05\n",
        " 2020-01-05",
        "٠٥/٠١/٢٠٢٠",
    ),
    *("NaT", "", " ", "epoch"),
    *(
        "1915-06-01",
        "1915-06-02",
        "2009-06-01",
        "2009-06-02",
        "2020-01-05T10:00:00",
        "2020",
        "$1",
        "12-25-2015",
    ),
]
_EDGE_CASE_NUMBERS = [
    *(
        "-0",
        "+05",
        " 7\r\n",
        "1e1",
        "1e400",
        "-inf",
        "+Infinity",
        "-nan",
        ".5",
        "5.",
        ".",
        "1d",
        "0x1F",
        "1_000",
        "٣",
    ),
    *(
        "1.005",
        "99.995",
        "99.994",
        "99999999.995",
        "99999999.994",
        "32767",
        "32767.9",
        "32768",
        "2147483648",
        "\x015",
    ),
    *(
        "9223372036854775808",
        "1 2",
        "--1",
        "1e",
        "1899",
        "1900",
        "2025",
        "2026",
        "9" * 3000,
    ),
]
_EDGE_CASE_STRINGS = [
    *("a,b", 'say "hi"', '"', "back\\slash\\", "two\nlines", "cr\rlf\r\n"),
    *(" padded ", "\t", "\xa0", "NA", "null", "#1", "😀"),
]


def _make_policies() -> list[dict]:
    rows = [
        {},
        {},
        make_policy(ID=2**63 - 1),
        make_policy(ID=-(2**63), SSN="9000 00001", LicensePlateNumber="aaa0001"),
    ]
    rows += [
        make_policy(ID=10 + n, **dict.fromkeys(DATE_COLUMNS, text))
        for n, text in enumerate(_EDGE_CASE_DATES)
    ]
    rows += [
        make_policy(ID=100 + n, **dict.fromkeys(NUMBER_TYPES, text))
        for n, text in enumerate(_EDGE_CASE_NUMBERS)
    ]
    rows += [
        make_policy(ID=200, Premium=text, Value_vehicle=text)
        for text in _EDGE_CASE_NUMBERS
    ]
    text_columns = ["Last_Name", "Type_fuel", "LicensePlateNumber"]
    rows += [
        make_policy(ID=300 + n, **dict.fromkeys(text_columns, text))
        for n, text in enumerate(_EDGE_CASE_STRINGS)
    ]
    rows += [
        make_policy(ID=400, R_Claims_history=value)
        for value in (float("nan"), float("-inf"), -0.0, 0.0, -2.675, 1e8)
    ]
    rows += [
        make_policy(ID=401, Type_risk=code, N_doors=code, Area=code)
        for code in (-32769, -32768, 9, 10, 32768)
    ]
    rows += [
        make_policy(
            ID=402, Date_last_renewal="31/01/1900", Date_next_renewal="31/12/9999"
        )
    ]
    rows += [
        make_policy(
            ID=410 + code, Date_start_contract=_CALENDAR_GAP_DATE, Type_risk=code
        )
        for code in (1, 2)
    ]
    rows += [
        make_policy(ID=403 + n, ZipCode="7", Last_Name="x" * 2000 + "yz"[:n])
        for n in range(3)
    ]
    return rows + [make_policy(ID=500, LicensePlateNumber="HOT-1", Weight="0")] * 300


def _make_messages() -> list[dict]:
    hot_key = dict(ID=500, LicensePlateNumber="HOT-1")
    clock_skewed_message = message(
        9_000_006,
        30,
        ID=200,
        Premium="NaN",
        received_at=datetime(2025, 3, 1, 9, 29, 59, 500_000),
    )
    return [
        message(9_000_001, 5, **hot_key, Premium="1"),
        message(
            9_000_002,
            5,
            **hot_key,
            Premium="2",
            Date_last_renewal="2022-03-15",
            Date_start_contract="2 Feb 2002",
        ),
        message(9_000_003, 1, **hot_key, is_deleted=True),
        message(9_000_004, ID=12, Date_last_renewal="31/12/9999", is_deleted=True),
        message(9_000_005, ID=400, Max_policies="40000"),
        message(9_000_009, ID=411, Date_start_contract=_CALENDAR_GAP_DATE, Premium="9"),
        *[clock_skewed_message] * 5,
        message(9_000_007, **dict.fromkeys(make_policy())),
        message(9_000_008, **dict.fromkeys(make_policy()) | {"ID": 600}),
    ]


def _make_typed_policies() -> list[dict]:
    numbers = (
        -0.5,
        12.0,
        1598.7,
        2147483647.9,
        2147483648.0,
        float("nan"),
        float("inf"),
    )
    date_fields = dict(
        Date_start_contract=date(1, 1, 1),
        Date_last_renewal=datetime(2020, 1, 5, 23, 59, 59, 999_999),
    )
    return [{}] + [
        dict(ID=700, Seniority=n, Cylinder_capacity=n, Premium=n, **date_fields)
        for n in numbers
    ]


def _make_csv_lines() -> list[dict]:
    header = "Premium,ID,Premium,Notes,Type_fuel"
    lines_by_file = {
        9000: [
            header,
            '"1,5",2,3,"a ""b""",""""',
            "1,2,3,4,5,",
            '1,"2"x',
            '1,2"',
            '"NA",7,,,\\',
        ],
        9001: [header, header, header, "", " ", ","],
        9002: ["ID"],
        9003: ["", "ID", "1"],
        9004: ['ID,"Premium', "1,2", ""],
        9005: ['"ID",,"a ""b""",', "1e1,,,", " 5 ,x", "9," + '"' + '""' * 5000 + '"'],
        9007: [
            "\ufeffID,Date_x,date_x,SSN,NOTES",
            "9007199254740993,1/2/2020,1/2/2020,9,\u00a0",
            "2,soon,none",
        ],
    }
    rows = [
        (file_id, line_no, text)
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rows.append((9006, 2, "ID"))
    return [
        dict(
            file_id=file_id,
            line_no=line_no,
            delivered_on=date(2025, 3, 1),
            line_text=text,
        )
        for file_id, line_no, text in rows
    ]


def write_dataset_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the standard tables to `target_dir`, appending the edge-case rows."""
    edge_cases_by_table = {
        "policies_raw": _make_policies(),
        "policies_pii": _make_policies(),
        "policy_feed": _make_messages(),
        "policies_typed": _make_typed_policies(),
        "policy_csv_lines": _make_csv_lines(),
        "broker_csv_lines": _make_csv_lines(),
        "name_pool": [],
        "column_rules": [],
    }
    for name, rows in edge_cases_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
