"""Small input tables covering the edge cases that their data contracts allow.

All data is synthetic, including the deliberately corrupted names and reports.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.builders import (
    full_report_batch,
    panel_row,
    raw_file_row,
    release_row,
    report_file_row,
    monthly_series,
    sheet_row,
)
from wardlens.vocabulary import HIGH_PRESSURE, LOW_TURNOVER, METRICS, SPARE_CAPACITY

NAMES = (
    "São Xato (Norte)",
    "São Xato (Norte)",
    "SAO  XATO NORTE",
    "SÃ£o Xato",
    'Vale; "Velho"',
    '"',
    "two\nlines",
    "two\r\nlines",
    " padded\t",
    "",
    "#2ª Zona",
    "back\\slash",
    "Ｐｏｒｔｏ ø ﬁm",
    "\U0001f3e5",
    "ﬃ",
    "Pará",
    "Paraná",
    "long " * 300,
)
ENTITIES = range(-1, 40)
STATES = (11, 11, 23, 34, 34, 34, 59, 7, 60)


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "report_files": _generate_reports(),
        "monthly_panel": _generate_panel(rng),
        "metric_releases": _generate_releases(rng),
        "population_estimates": _generate_population(rng),
        "annual_sheet": _generate_sheet(rng),
        "cluster_labels": [
            {
                "entity_id": entity_id,
                "cluster_name": rng.choice([HIGH_PRESSURE, LOW_TURNOVER, None]),
            }
            for entity_id in ENTITIES[5:]
        ]
        + [{"entity_id": 50, "cluster_name": SPARE_CAPACITY}],
        "entity_registry": [
            {
                "entity_id": entity_id,
                "entity_name": rng.choice([*NAMES, None]),
                "entity_abbr": rng.choice(["AB", "ab", "", "C;D", None]),
                "state_code": rng.choice(STATES),
            }
            for entity_id in range(2, 53)
        ],
        "state_registry": [
            {
                "state_code": code,
                "state_abbr": f"S{code}",
                "state_name": f"State; {code}",
            }
            for code in (11, 34, 41)
        ],
    }


def _generate_panel(rng: random.Random) -> list[dict]:
    def random_metric(upper_bound: int) -> float | None:
        return rng.choice(
            [None, 0.0, -3.0, *(float(rng.randrange(upper_bound)) for _ in range(9))]
        )

    rows = []
    for entity_id in ENTITIES:
        name = rng.choice(NAMES)
        state = rng.choice(STATES)
        is_stable = entity_id % 3 == 0
        for year, month in (
            (y, m) for y in (1999, 2023, 2024, 2025, 2026) for m in range(1, 13)
        ):
            if not is_stable and rng.random() < 0.3:
                continue
            if not is_stable and rng.random() < 0.05:
                name = rng.choice(NAMES)
                state = rng.choice(STATES)
            row = panel_row(month, entity_id, year, entity_name=name, state_code=state)
            row |= {metric: random_metric(40) for metric in METRICS}
            row["admissions"] = (
                float(rng.randrange(90, 110)) if is_stable else random_metric(200)
            )
            row["bed_days"] = random_metric(1500)
            row["amount"] = rng.choice(
                [None, Decimal(rng.randrange(-99, 10**13)) / 100]
            )
            rows += [row] * rng.choice([1, 1, 1, 3])
    rows += monthly_series([0.0, 0.0, 5.0], 100) + monthly_series(
        [None, None], 101, state_code=41
    )
    rows += monthly_series(
        [100.0, 100.0, 100.0, 100.0, 60.0, 59.0, None], 102, bed_days=1e15
    )
    return rng.sample(rows, len(rows))


def _generate_releases(rng: random.Random) -> list[dict]:
    # Includes a cutoff boundary at microsecond precision and a time in a daylight saving gap.
    timestamps = [
        datetime(2025, 11, 30),
        datetime(2026, 2, 1),
        datetime(2026, 1, 31, 23, 59, 59, 999_999),
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 11, 1, 1, 30),
        datetime(2026, 12, 1),
        datetime(2027, 2, 3),
    ]
    delays = [
        timedelta(seconds=s) for s in (-0.5, 0, 86_400, 86_400.000001, 9_000_000.7)
    ]
    rows = []
    for release_id in rng.sample(range(10_000), 900):
        published_at = rng.choice(timestamps)
        year, month = rng.choice(
            [(2024, 2), (2025, 11), (2025, 12), (2026, 1), (2027, 1)]
        )
        row = release_row(
            release_id,
            rng.choice([None, 0, 7, 7, 100, 2.5, -4]),
            number=month,
            ref_year=year,
            entity_id=rng.choice([0, 1, 2, 3, 101, 102, 999]),
            entity_name=rng.choice(NAMES),
            state_code=rng.choice(STATES),
            metric=rng.choice(
                [*METRICS, *["admissions"] * 4, "Admissions", "amount ", ""]
            ),
            published_at=published_at,
            received_at=published_at + rng.choice(delays),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rng.sample(rows, len(rows))


def _generate_population(rng: random.Random) -> list[dict]:
    rows = [
        {
            "entity_id": entity_id,
            "ref_year": year,
            "population": rng.choice([None, 0, 900, 12_345]),
        }
        for entity_id in ENTITIES
        for year in (2023, 2025)
        if rng.random() < 0.9
    ]
    return rows + rows[:9] + [{"entity_id": 1, "ref_year": 2026, "population": None}]


def _generate_sheet(rng: random.Random) -> list[dict]:
    edge_cases = [
        None,
        "",
        "-",
        "inf",
        "NaN",
        "1.234,5",
        "1e3",
        "12,",
        ",5",
        "7\n",
        "٣",
        " +3.5\t",
        "-0",
    ]

    def random_cell() -> float | str | None:
        return rng.choice(edge_cases) if rng.random() < 0.08 else rng.uniform(1, 50)

    rows = [
        sheet_row(entity_id, [random_cell() for _ in range(6)])
        for entity_id in ENTITIES
    ]
    rows += [sheet_row(entity_id, [9, 9, 9, 9, 60, 100]) for entity_id in range(50, 54)]
    return [row | {"entity_name": rng.choice([*NAMES, None])} for row in rows]


def _generate_reports() -> list[dict]:
    north_entities = {f"11000000{n:02d} Área {n}": 10 + 7 * n for n in range(1, 9)}
    malformed_lines = (
        'Área;" 2025/Jan ";2025/Fev;"2024/Fev";"2025/Feb";"2025/mar";"Total"',
        '"1100000001 Área 1";100,505;-0,005;-;1;1;300',
        '"1100000001 Área 1";100,505;7;;1;1;300',
        '"1100000002\tÁrea 2 ";" 5 ";1.5;\t+2',
        '"1100000002 AREA 2";NaN;1.234,5;1e3',
        '"1100000003 Vale; ""Velho""";"1;2";"";99999999999999999',
        "1100000004 Área 4;1;2;3;4;5;6;7",
        "1100000005;1;2;3",
        "11000000055 too long a code;1;2;3",
        '"0000000000 Ignorado";1;1;1',
        '"Total";1;1;1;1;1;1;1',
        '" Total ";207,01;-;3',
        '"Total";0;0;0',
        "",
        "Fonte: dados inventados;;;;;;;;;",
    )
    census_lines = (
        '"Cód.";"Área";" 2024 ";"2025";"2026";"20255"',
        '"1";"País";"3000";"3200";"1";"1"',
        '"1100000001";"Área 1";"1000";"1.100 (*)";"...";"1"',
        '"1100000002";"Área; 2";"2000";"...";"5"',
        '"1100000002";"Área; 2";"2000";"";"6"',
        '" 1100000003";"Área 3";"1";"1"',
        '"1100000004";"Área 4";"1234567890123456789";"-12,5"',
        '"1100000005";"Área 5";"1";"1";"1";"1";"1"',
        *(f'"11000000{n:02d}";"x";"1";"{n}0 000"' for n in (6, 7, 8)),
        '"0000000000";"Ignorado";"0";"0"',
    )
    valid_lines = (
        '"Área";"2025/Jan";"2025/Abr"',
        '"1100000001 Other";100,505;3',
        '"1100000009 New";-;4',
    )
    return [
        *full_report_batch("north", north_entities),
        report_file_row(
            "north/z/a-2/x.csv", "amount", *malformed_lines, ending="\r\n", day=50
        ),
        report_file_row(
            "north/z/a/y.csv", "amount", *valid_lines, encoding="utf-8", day=60
        ),
        report_file_row("north/z.CSV", "amount", *valid_lines),
        report_file_row(
            "north/zz.csv", "population", *census_lines, encoding="utf-8-sig", day=50
        ),
        report_file_row("north/é.csv", "stays", day=50),
        report_file_row(
            "north/y.csv", "published_avg_stay", "", '"1100000001 Área 1";4'
        ),
        *full_report_batch(
            "overlap", {"1100000008 Área 8": 66, "1100000007 Área 7": 5}, day=40
        )[::-1],
        *full_report_batch("no stays", {"2300000001 Área 23": 31})[2:],
        report_file_row(
            "no stays/a.csv",
            "admissions",
            '"Área";"2025/Jan"',
            '"2300000001 Área 23";9',
        ),
        *full_report_batch("no deaths", {"3400000001 Área 34": 12})[:5],
        raw_file_row("junk/null.csv", None),
        raw_file_row("junk/empty.csv", b""),
        raw_file_row("junk/binary.csv", bytes(range(33, 256))),
        raw_file_row("junk/title only.csv", b"Leitos"),
        raw_file_row(
            "junk/both.csv", b"Morbidade hospitalar e leitos\nQuantidade SUS\n"
        ),
        raw_file_row("notes/read me.txt", b"nothing here"),
    ]
