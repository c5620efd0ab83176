"""Small edge-case tables with nulls, duplicate rows, orphan keys, duplicate names, skewed keys and malformed text.

All records are synthetic, and the data quality issues are intentional.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from wardlight.facilities.bronze import HEADER
from wardlight.schema import DIM_FACILITY

WHITESPACE_PADDING = [
    "",
    "",
    "",
    " ",
    "  ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE} ",
]
NAMES = [
    '"Old" Mill',
    "East, Wing",
    "back\\slash\\",
    "Zoë",
    "zoë",
    "Twin",
    "Twin",
    "診療所",
    "😀",
    "ﬀ",
    '"',
    "",
    None,
]
TYPES = [
    "Walk-In Clinic",
    "o'neil X-RAY 3d",
    "CLÍNICA única",
    "MRI Suite",
    "Rehab  House",
    "",
    None,
]
CITIES = [
    "Ash",
    "Ash",
    "Ash",
    "ash",
    "Birch Falls",
    "Birch  Falls",
    "Cove",
    "#1",
    "",
    None,
]
STATES = ["OH", "oh", "Ohio", "NEW YORK", "new  york", "NY", "zz", "Ontario", "", None]
REGIONS = ["Amber Coast", "Glass Lakes", "Élan Basin", "amber coast", "", None, None]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    facilities = [_make_facility(rng, f"FAC{number}") for number in range(1, 25)]
    providers = [
        {
            "provider_id": f"PRV{number}",
            "provider_name": rng.choice(NAMES),
            "specialty": rng.choice(["Heart", "heart", "Lung", None]),
            "primary_facility_id": _key(rng, "FAC", 8),
            "is_pcp": rng.choice([True, False, False, None]),
        }
        for number in range(1, 15)
    ]
    patients = [
        {
            "patient_id": f"PAT{number}",
            "assigned_pcp_id": _key(rng, "PRV", 14),
            "home_facility_id": _key(rng, "FAC", 10),
            "patient_sex": rng.choice(["F", "M", None]),
        }
        for number in range(1, 150)
    ]
    encounters = [_make_encounter(rng, f"ENC{number}") for number in range(6000)]
    return {
        "fact_encounters": encounters
        + rng.sample(encounters, 60)
        + [encounters[1]] * 300,
        "dim_patient": patients,
        "dim_provider": providers,
        "dim_facility": facilities,
        "dim_diagnosis": [
            {
                "icd10_code": f"D{number}",
                "clinical_category": rng.choice(["Airways", "Skin", "skin", None]),
            }
            for number in range(1, 12)
        ],
        "dim_procedure": [
            {
                "procedure_code": "27447",
                "procedure_description": "Total KNEE Replacement",
            },
            {
                "procedure_code": "00001",
                "procedure_description": "partial knee replacement, left",
            },
            {"procedure_code": "00002", "procedure_description": "knee  replacement"},
            {"procedure_code": "NONE"},
        ],
        "dim_visit_type": [
            {
                "visit_type_id": f"V{number}",
                "visit_type_name": f"Type {number}",
                "is_standard": is_standard,
            }
            for number, is_standard in enumerate([True, True, False, None], start=1)
        ],
        "encounter_feed": _make_feed_rows(rng),
        "facilities_raw": [
            {
                "record_no": 3 * number,
                **_make_raw_record(rng, [*WHITESPACE_PADDING, "\n", "\r\n"]),
            }
            for number in range(300)
        ],
        "facility_csv_lines": _make_csv_lines(rng),
        "pcp_reassignments": _make_reassignments(rng),
    }


def _key(rng: Random, prefix: str, num_keys: int) -> str | None:
    """Return a random foreign key: the hot key a third of the time, and occasionally a null or orphan key."""
    candidates = [
        f"{prefix}1",
        f"{prefix}{rng.randint(1, num_keys)}",
        None,
        "",
        f"{prefix.lower()}1",
        f"{prefix}1 ",
    ]
    return rng.choices(candidates, [33, 61, 3, 1, 1, 1])[0]


def _make_facility(rng: Random, facility_id: str | None) -> dict:
    attributes = (
        rng.choice(values) for values in (NAMES, TYPES, CITIES, STATES, REGIONS)
    )
    return dict(zip(DIM_FACILITY.columns, (facility_id, *attributes)))


def _make_encounter(rng: Random, encounter_id: str | None) -> dict:
    admit_date = date(2022, 10, 1) + timedelta(rng.randrange(1188))
    stay_days = rng.choice([0, 0, 1, 2, 9, -1])
    values = {
        "primary_procedure_code": rng.choice(
            ["27447", "00001", "00002", "NONE", "99999"]
        ),
        "encounter_type": rng.choice(
            ["Inpatient", "Outpatient", "Emergency"] * 4 + ["inpatient", "Inpatient "]
        ),
        "payer_type": rng.choice(
            ["Commercial", "Medicare", "Medicaid", "Self-Pay"] * 4 + ["", "MEDICARE"]
        ),
        "admit_date": admit_date,
        "discharge_date": admit_date + timedelta(stay_days + (rng.random() < 0.05)),
        "length_of_stay_days": stay_days,
        "patient_age": rng.choice(
            [-1, 0, 1, 4, 5, 12, 13, 18, 19, 39, 40, 64, 65, 99, 999]
        ),
        "patient_sex": rng.choice("FMU"),
        "total_charges": rng.choice(
            [0, 10005, -2050, rng.randrange(10**7), rng.randrange(999)]
        )
        / 100,
        "total_paid": rng.choice([0.0, 0.5, -1.5, rng.randrange(10**6) / 100]),
        "readmitted_30d": int(rng.random() < 0.2),
        "mortality_flag": int(rng.random() < 0.05),
        "complication_flag": int(rng.random() < 0.1),
        "complication_type": rng.choice([None] * 8 + ["", "Bleeding"]),
    }
    return {
        "encounter_id": encounter_id,
        "patient_id": _key(rng, "PAT", 140),
        "provider_id": _key(rng, "PRV", 13),
        "facility_id": _key(rng, "FAC", rng.choice([6, 26])),
        "primary_icd10_code": _key(rng, "D", 11),
        "visit_type_id": _key(rng, "V", 4),
        **{
            column: None if rng.random() < 0.04 else value
            for column, value in values.items()
        },
    }


def _make_feed_rows(rng: Random) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(10**12), 500):
        existing_id = f"ENC{rng.randrange(150)}"
        new_id = f"NEW{rng.randrange(120)}"
        encounter_id = rng.choices(
            ["ENC1", existing_id, new_id, None, "", "  ", "\t"],
            [30, 30, 34, 2, 1, 2, 1],
        )[0]
        changed_at = datetime(2026, 1, 1) + timedelta(seconds=rng.randrange(4 * 86400))
        delay = timedelta(
            seconds=rng.choice([0, -0.5, 59.999, 86400, 86400.000001, 3 * 86400])
        )
        metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "received_at": changed_at + delay,
        }
        changes.append({**metadata, **_make_encounter(rng, encounter_id)})
    invalid_change = {
        "change_id": -1,
        "changed_at": datetime(2026, 1, 20),
        "received_at": datetime(2026, 1, 20),
    }
    feed_rows = changes + rng.sample(changes, 40) + [changes[0]] * 30 + [invalid_change]
    rng.shuffle(feed_rows)
    return feed_rows


def _make_reassignments(rng: Random) -> list[dict]:
    dates = [date(2023, 1, 1) + timedelta(17 * step) for step in range(60)] + [
        date(1970, 1, 1),
        date(2099, 1, 1),
        None,
    ]
    reassignments = [
        {
            "reassignment_id": reassignment_id,
            "received_at": datetime(2026, 1, 1) + timedelta(hours=index),
            "patient_id": _key(rng, "PAT", 140),
            "new_pcp_id": _key(rng, "PRV", 13),
            "effective_date": rng.choice(dates),
        }
        for index, reassignment_id in enumerate(rng.sample(range(10**6), 400))
    ]
    return reassignments + rng.sample(reassignments, 30)


def _make_raw_record(rng: Random, padding: list[str]) -> dict:
    record = _make_facility(rng, _key(rng, "FAC", 60))
    if rng.random() < 0.1:
        record.update(city=f"Lone {rng.randrange(9)}", region=None)
    return {
        column: text and rng.choice(padding) + text + rng.choice(padding)
        for column, text in record.items()
    }


def _make_csv_lines(rng: Random) -> list[dict]:
    """Generate lines of CSV files whose names do not sort in landing order. Two files land together, interleaved."""

    def make_line() -> str:
        fields = [*_make_raw_record(rng, WHITESPACE_PADDING).values(), "extra"][
            : rng.choice([6] * 8 + [2, 5, 7])
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        edge_case_lines = ["", "   ", "\t", ",,,,,", ",,", '""', ",".join(HEADER)]
        return rng.choice(edge_case_lines) if rng.random() < 0.15 else buffer.getvalue()

    def make_file(name: str, size: int) -> list[dict]:
        texts = [",".join(HEADER), *(make_line() for _ in range(size)), ""]
        line_numbers = (
            number + 5 * (number > 20) for number in range(1, len(texts) + 1)
        )
        return [
            {"file_name": name, "line_no": number, "line_text": text}
            for number, text in zip(line_numbers, texts)
        ]

    first = make_file("b desk 100%+.csv", 40)
    second = make_file("_a/désk=1.csv", 40)
    batches = [
        make_file("z.csv", 80),
        make_file("none.csv", 0),
        first[:15] + second[:30] + first[15:] + second[30:],
        make_file("7", 30),
    ]
    lines = [
        {**line, "landed_at": datetime(2026, 1, day)}
        for day, batch in enumerate(batches, 1)
        for line in batch
    ]
    return [
        {"line_id": 499_900 + 2 * index, **line} for index, line in enumerate(lines)
    ]
