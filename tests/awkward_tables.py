"""A small synthetic dataset of edge cases for every table.

Values are drawn from short lists of boundary values, nulls and malformed text, so ties, duplicates and
exact boundary matches are common. The data is skewed: one patient accounts for a third of the rows.
"""

from __future__ import annotations

import functools
import random

from sproutline.schemas import FEEDING_VARIABLES
from tests import builders
from tests.builders import BIRTH_EPOCH_MILLIS, DAY, HOUR, NAN, timestamp_at_day

PATIENT_IDS = [f"{number:024x}" for number in range(90)] + [
    "A" * 24,
    "a" * 24,
    "ñ" * 24,
]
WEIGHTS = [2000.0, 2200.0, 2250.0, 2500.0, 2750.0, 3000.0, 3500.0, 4250.0] * 4 + [
    500.0,
    501.0,
    30000.0,
    NAN,
    None,
]
LENGTHS = [42.0, 44.0, 44.5, 46.25, 48.0, 52.0, 54.0] * 5 + [25.0, -1.0, NAN, None]
HEAD_CIRCUMFERENCES = [29.0, 31.0, 31.5, 33.0, 34.0, 36.0, 39.0] * 5 + [
    15.0,
    0.0,
    NAN,
    None,
]
GESTATIONAL_AGES = [
    170,
    171,
    195,
    196,
    223,
    224,
    245,
    258,
    259,
    266,
    273,
    280,
    281,
    286,
    287,
    294,
    308,
    309,
    371,
    462,
    650,
]
MISSING_CURVE_DAYS = (266, 301)


@functools.cache
def awkward_tables() -> dict[str, list]:
    """Return the generated rows for every table, keyed by table name."""
    rng = random.Random(7)
    documents = [_random_document(rng, patient_id) for patient_id in PATIENT_IDS[:-2]]
    return {
        "patient_docs": documents,
        "code_docs": [
            _random_code_document(rng, patient_id, index)
            for index, patient_id in enumerate(PATIENT_IDS)
            if index != 5
        ],
        "feeding_sheet": [_random_sheet_row(rng) for _ in range(60)] + [{}, {}],
        "feeding_workbooks": _random_workbooks(rng),
        "patient_exports": _add_duplicates_and_shuffle(rng, _random_exports(rng)),
        "visit_feed": _add_duplicates_and_shuffle(
            rng, [_random_feed_entry(rng, feed_id) for feed_id in range(700)]
        ),
        "stage_measurements": _add_duplicates_and_shuffle(
            rng, [_random_measurement(rng) for _ in range(1100)]
        ),
        "stage_patients": [
            _random_patient(rng, patient_id, code)
            for code, patient_id in enumerate([*PATIENT_IDS[:-1], "unseen"])
        ],
        "sd_curves": _make_sd_curves(),
        "percentile_curves": builders.make_flat_percentile_curves(MISSING_CURVE_DAYS),
        "curve_files": _make_curve_files(),
    }


def _random_patient_id(rng: random.Random) -> str:
    return PATIENT_IDS[0] if rng.random() < 1 / 3 else rng.choice(PATIENT_IDS)


def _choose_with_edge_cases(rng: random.Random, typical_values: list, *edge_cases):
    return rng.choice(edge_cases if rng.random() < 0.06 else typical_values)


def _add_duplicates_and_shuffle(rng: random.Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_sizes(rng: random.Random) -> list:
    return [rng.choice(values) for values in (WEIGHTS, LENGTHS, HEAD_CIRCUMFERENCES)]


def _random_visit(rng: random.Random) -> dict | None:
    visit_id = _choose_with_edge_cases(rng, [1, 1, 1, 2, 3, 5], 0, -1, None)
    visit = builders.make_visit(
        visit_id, rng.choice([-1 / 24, 0, 1, 3, 21, 28, 31, 150]), *_random_sizes(rng)
    )
    invalid_dates = ("", "sin dato", "99999999999999", "1.5", None)
    return _choose_with_edge_cases(
        rng,
        [visit],
        None,
        *(
            {**visit, "AN_timestamp": builders.make_mongo_date(text)}
            for text in invalid_dates
        ),
    )


def _random_document(rng: random.Random, patient_id: str) -> dict:
    visits = [_random_visit(rng) for _ in range(rng.randrange(7))]
    if patient_id == PATIENT_IDS[0] and rng.random() < 0.7:
        return builders.document(patient_id, visits)
    document = builders.document(
        patient_id,
        _choose_with_edge_cases(rng, [visits], None),
        born=_choose_with_edge_cases(
            rng,
            [
                BIRTH_EPOCH_MILLIS - HOUR,
                BIRTH_EPOCH_MILLIS - 1,
                BIRTH_EPOCH_MILLIS,
                BIRTH_EPOCH_MILLIS + HOUR,
                BIRTH_EPOCH_MILLIS + DAY,
            ],
            None,
            "x",
            -5,
            2**63,
        ),
        weight=_choose_with_edge_cases(
            rng, [1990.0, 2000.0, 2010.0, 2010.5, 3000.0], 500.0, NAN, None
        ),
        sex=_choose_with_edge_cases(rng, [1, 2], 3, 0, None),
        site=_choose_with_edge_cases(rng, [1, 2, 7], None),
        length=rng.choice(LENGTHS),
        head=rng.choice(HEAD_CIRCUMFERENCES),
        stay=rng.choice([0, 9, None]),
        gestation=_choose_with_edge_cases(rng, [171, 252, 259], 34, 170, None),
        chosen=_choose_with_edge_cases(rng, ["1", ""], None),
    )
    return _choose_with_edge_cases(
        rng,
        [document],
        *({**document, section: None} for section in list(document)[1:]),
    )


def _random_code_document(rng: random.Random, patient_id: str, index: int) -> dict:
    code = rng.choice([index] * 7 + [1, index + 1])
    return builders.make_code_document(
        patient_id,
        _choose_with_edge_cases(rng, [1], None, 2),
        _choose_with_edge_cases(rng, [code], None),
    )


def _random_sheet_row(rng: random.Random) -> dict:
    code = rng.randrange(100)
    cell_values = [
        "0",
        "1",
        " 1 ",
        "9",
        "-0.5",
        "12.0",
        "#NULL!",
        "",
        "s/d",
        "1,5",
        "1e3",
        "+1",
        ".5",
        "1.",
        "1\n",
        None,
    ]
    answers = {name: rng.choice(cell_values) for name in FEEDING_VARIABLES}
    code_variants = [code, f"{code}.0", f"{code}.9", f" {code} "]
    return builders.make_sheet_row(
        _choose_with_edge_cases(rng, [1], "#NULL!"),
        _choose_with_edge_cases(rng, code_variants, None, "s/d"),
        **answers,
    )


def _random_workbooks(rng: random.Random) -> list[tuple]:
    files = []
    for index in range(9):
        rows = [_random_sheet_row(rng) for _ in range(15)]
        content = builders.make_workbook(
            [list(rows[0]), *(list(row.values()) for row in rows)]
        )
        files.append(
            (
                f"site {index % 2}/{index}.xlsx",
                timestamp_at_day(index % 3),
                content if index else content[:200],
            )
        )
    return files


def _random_exports(rng: random.Random) -> list[tuple]:
    mutations = {
        '"AN_Peso": 2500.0': [
            '"AN_Peso": "2500"',
            '"AN_Peso": 2.5e3',
            '"AN_Peso": "2.5e3"',
            '"AN_Peso": true',
        ],
        '"V_id": 2': ['"V_id": 2.9', '"V_id": "2"', '"v_id": 2', '"V_id": [2]'],
        '"Iden_Sexo": 2': [
            '"Iden_Sexo": "2.0"',
            '"Iden_Sexo": " 2"',
            '"Iden_S\\u0065xo": 2',
        ],
        f'{{"$numberLong": "{BIRTH_EPOCH_MILLIS}"}}': [
            '"2021-01-01T00:00:00Z"',
            str(BIRTH_EPOCH_MILLIS),
            f'{{"$numberLong": {BIRTH_EPOCH_MILLIS}}}',
        ],
        '"Antropometria": [': [
            '"Antropometria": {}, "Otra": [',
            '"Antropometria": "[1]", "Otra": [',
        ],
    }
    lines = [
        None,
        "",
        "[]",
        "7",
        "null",
        "{}",
        '{"_id": null}',
        '{"_id": "bare"}',
        '{"_id": {"$oid": null}}',
    ]
    for _ in range(200):
        line = builders.as_json(_random_document(rng, _random_patient_id(rng)))
        fragment = rng.choice(list(mutations))
        line = line.replace(
            fragment, rng.choice([fragment, fragment, *mutations[fragment]])
        )
        lines.append(
            _choose_with_edge_cases(
                rng,
                [line, f"  {line}\t"],
                line[:-1],
                line + line,
                line + "]",
                f"[{line}]",
            )
        )
    return [
        builders.make_export(export_id, rng.choice([0, 3, 30, 33, 60, 121]), line)
        for export_id, line in enumerate(lines)
    ]


def _random_feed_entry(rng: random.Random, feed_id: int) -> dict:
    day = rng.choice([-90, -1 / 24, 0, 3, 3 - 1 / 24, 30, 90, 91, 120, 210, 301])
    weight, length, head = _random_sizes(rng)
    return builders.make_feed_entry(
        feed_id,
        _choose_with_edge_cases(rng, [_random_patient_id(rng)], None),
        _choose_with_edge_cases(rng, [1, 2, 3, 4, 5, 6], 0, None),
        day,
        weight,
        AN_Talla=length,
        AN_PC=head,
        AN_timestamp=_choose_with_edge_cases(rng, [timestamp_at_day(day)], None),
        Iden_Sede=rng.choice([1, 7, 7, None]),
        received_at=timestamp_at_day(
            min(300, day + rng.choice([0, 0, 1, 1.001, 30, -1]))
        ),
    )


def _random_measurement(rng: random.Random) -> tuple:
    age = _choose_with_edge_cases(rng, GESTATIONAL_AGES, None, -3, 720)
    return builders.make_measurement(
        _random_patient_id(rng),
        rng.choice([0, 0, 1, 1, 2, 10]),
        age,
        *_random_sizes(rng),
    )


def _random_patient(rng: random.Random, patient_id: str, code: int) -> dict:
    answers = {
        variable: rng.choice([0.0, 0.0, 1.0, 1.0, 9.0, NAN, None])
        for variable in FEEDING_VARIABLES
    }
    answers |= {
        "edaddestete": rng.choice([36.0, 259.0, 280.0, 280.5, 300.0, 900.0, NAN, None]),
        "pesodesteteoxigeno": rng.choice(WEIGHTS),
        "HD_TotalDiasHospital": rng.choice([0, 3, 4, 40, None]),
    }
    sex = 1 if patient_id == PATIENT_IDS[0] else rng.choice([1, 2] * 5 + [3, 0, 9])
    return builders.patient(
        patient_id, sex, rng.choice([1, 2, 7, 7, 10 + code]), code, **answers
    )


def _make_sd_curves() -> list[dict]:
    overrides_by_day = {
        245: {"des_3Neg": None},
        273: {"des_3": None},
        258: {"des_1": 1.0},
        294: {"des_3Neg": 1.0},
    }
    curves = [
        row | overrides_by_day.get(row["days"], {})
        for row in builders.make_flat_sd_curves(MISSING_CURVE_DAYS)
    ]
    return [row for row in curves if (row["days"], row["measure"]) != (308, "pc")]


def _make_curve_files() -> list[tuple]:
    shifted_curves = [
        row | {"des_0": row["des_0"] * 1.02} for row in builders.make_flat_sd_curves()
    ]
    files = builders.curve_files(shifted_curves, builders.make_flat_percentile_curves())
    paths = sorted(files)
    files[paths[0]] = "\r\n" + files[paths[0]].replace("\n", "\r\n") + "\r\n"
    files[
        paths[1]
    ] += "0,280,1,2,3,4,5,6,7\n0,x,1\n0,-5,1\n0, 0999 ,1,2,2,4,5,6,7\n0,998,1, 2 ,n/a\n \n"
    files[paths[2]] = files[paths[2]].replace("des_1,des_2", "des_2,des_1")
    files[paths[3]] = files[paths[3]].replace("des_0", "DES_0")
    files[paths[4]] = "days,other\n161,1\n"
    files[paths[5]] = ""
    files[paths[6] + ".bak"] = files.pop(paths[6])
    return list(files.items())
