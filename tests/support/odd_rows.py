"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic.

Values are sampled from small pools to produce key collisions, conflicting rules and timestamp ties. IDs start
well above those of the shared test tables, to which these rows are appended.
"""

from random import Random

from polltide.operators.uploads import HEADER_TO_COLUMN
from tests.support.tables import (
    may_timestamp,
    may_date,
    poll,
    make_race_config,
    rules,
    make_upload,
)

FIRST_ID = 900_000
NAN, INF = float("nan"), float("inf")

SHEETS = ["Norte", "norte ", "Sur/Este.ñ", ""]
NAMES = [
    "Ana",
    "Beto",
    "Caro",
    "ana",
    " Ana\t",
    "Áña",
    "Bet",
    "A_B",
    "A-B",
    'X, "Y"',
    "No sabe",
    "Otro",
    "Error",
    "",
]
NUMBERS = [
    "40",
    "33.3",
    "33.4",
    "0",
    "-0",
    "0.25",
    "12.35",
    " 7.5\xa0",
    "+8",
    "-3",
    "400",
    "NE",
    "",
    "1,2",
    ".5",
    "1e2",
    None,
]
HOUSES = [
    "Casa",
    " Casa\xa0",
    "casa",
    "Ébano, S.C.",
    'La "Otra"',
    "Dos\nlíneas",
    "",
    None,
]
RULE_KINDS = [
    "deny_poll",
    "deny_number",
    "deny_house",
    "deny_option",
    "alias",
    "contains",
    "coalition",
    "other",
    "undecided",
    "colour",
    "colour",
    "short_name",
    "short_name",
    "unheard_of",
]
CONTENDER_LISTS = [
    ["Ana", "Beto"],
    ["Beto", "Ana", "Caro"],
    ["Ana", "Ana"],
    [None, "Beto", "Ana"],
    ["Ana"],
    [],
    ["Otro", "Ana"],
    ["Ana", "Beto", "Caro", "No sabe"],
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, guaranteeing only key constraints and required columns."""
    rng = Random(seed)
    races = _make_races(rng)
    return {
        "races": races,
        "race_rules": [
            rule for race in races for rule in _make_rules(rng, race["race_id"])
        ]
        + _make_rules(rng, 999_999),
        "poll_sheet": [
            row for poll_index in range(260) for row in _make_poll_rows(rng, poll_index)
        ],
        "sheet_uploads": _make_uploads(rng),
        "approval_sheet": _make_approval_rows(rng),
        **_make_capture_tables(rng),
        **_make_sampler_tables(rng),
        "report_settings": [
            {
                "race_id": race["race_id"],
                "show_marker": rng.choice([True, False, None]),
                "hidden_options": rng.choice(
                    [None, ["Otro", None, "Otro"], [" otro", *race["contenders"][:1]]]
                ),
            }
            for race in races[1:]
        ],
    }


def _choose_usual_or_edge_case(rng: Random, usual_value, *edge_cases):
    return usual_value if rng.random() < 0.85 else rng.choice(edge_cases)


def _make_races(rng: Random) -> list[dict]:
    return [
        make_race_config(
            FIRST_ID + index,
            sheet=[*SHEETS, "No rows"][index % 5],
            kind=rng.choice(["party", "candidate", "interna/ñ .", ""]),
            question=_choose_usual_or_edge_case(rng, None, "Voto"),
            cutoff=rng.choice([None, may_date(-30)]),
            cutoff_inclusive=rng.random() < 0.5,
            key_with_id=rng.random() < 0.7,
            zero_fill=rng.random() < 0.5,
            contenders=CONTENDER_LISTS[index % len(CONTENDER_LISTS)],
            election_date=rng.choice(
                [may_date(33), may_date(33), may_date(20), may_date(5), may_date(-100)]
            ),
        )
        for index in range(18)
    ]


def _make_rules(rng: Random, race_id: int) -> list[dict]:
    match_texts_by_kind = {
        "deny_poll": ["P3", "P8", "p3"],
        "deny_number": ["2", "7", "07"],
        "deny_house": ["casa", ""],
    }
    kinds = rng.choices(RULE_KINDS, k=rng.choice([0, 8, 16]))
    names = NAMES[2:]
    rule_specs = [
        (
            kind,
            rng.choice(match_texts_by_kind.get(kind, names)),
            rng.choice([*NAMES, None]),
        )
        for kind in kinds
    ]
    rule_specs += [
        (kind, "Ana", rng.choice([None, "A", "B"]))
        for kind in rng.choices(RULE_KINDS[7:], k=3)
    ]
    return rules(*rule_specs, race_id=race_id)


def _make_poll_rows(rng: Random, poll_index: int) -> list[dict]:
    start_day = rng.choice([-30, *range(-45, 20)])
    end_day = start_day + _choose_usual_or_edge_case(
        rng, rng.randint(0, 4), -2, 25, 365
    )
    names = [name for name in NAMES[:3] if rng.random() < 0.9] + rng.sample(
        [*NAMES, None], 2
    )
    rows = poll(
        _choose_usual_or_edge_case(rng, f"P{poll_index}", None, "P3", "", "é"),
        {
            name: _choose_usual_or_edge_case(rng, f"{rng.uniform(1, 60):.2f}", *NUMBERS)
            for name in names
        },
        sheet=rng.choice(SHEETS),
        house=rng.choice(HOUSES),
        n_resp=_choose_usual_or_edge_case(
            rng,
            rng.choice(["400", "1200.9", "2501"]),
            "999999999",
            "1234567890",
            *NUMBERS,
        ),
        margin_error=rng.choice(
            ["3.1", "2.45", "2.55", "-0.04", "2.4500000000000000001", "±3", None]
        ),
        survey_mode=rng.choice(
            ["DISEÑO Mixto", "disen\N{COMBINING TILDE}o mixto", "él ", "", None]
        ),
        question=rng.choice(["Voto", "Voto", "voto", None]),
        matchup=_choose_usual_or_edge_case(rng, None, "", "2"),
        start_date=_choose_usual_or_edge_case(
            rng, may_date(start_day), None, may_date(start_day), may_date(start_day)
        ),
        end_date=_choose_usual_or_edge_case(
            rng, may_date(end_day), None, may_date(end_day), may_date(end_day)
        ),
        pub_date=_choose_usual_or_edge_case(rng, may_date(end_day + 2), None),
        entered_at=may_timestamp(
            min(end_day + rng.choice([3, 16]), 20), rng.choice([0, 3, 20, 23.99])
        ),
        source_url=rng.choice(
            [None, "", f"https://polls.example/{rng.randint(0, 25)}"]
        ),
    )
    overrides = [
        {},
        {"pub_date": None},
        {"pct_party": "1", "pct_candidate": None},
        {"poll_id": f"P{poll_index - 1}"},
    ]
    rows_to_duplicate = rng.sample(
        rows, _choose_usual_or_edge_case(rng, 0, 1, len(rows))
    )
    return rows + [
        {**row, "entered_at": may_timestamp(20, 21), **rng.choice(overrides)}
        for row in rows_to_duplicate
    ]


def _make_uploads(rng: Random) -> list[dict]:
    cells = [
        "P3",
        "P8",
        "Q1",
        "",
        '""',
        '"a, ""b"""',
        " 7 ",
        "2024-05-01",
        "2024-02-30",
        "2024-5-1",
        "1200.7",
        "a\rb",
    ]
    extra_headers = [
        "",
        "x",
        "X 2",
        "x_2",
        "Año",
        '"Nota, ""1"""',
        "2024",
        "¿ID?",
        "Inicio ",
        "FINAL",
    ]
    bodies = [
        "",
        "\n",
        "\N{BYTE ORDER MARK}",
        '"open,id\nP1,2',
        "\r\nid\nP1",
        "id",
        "a,a,a_2,a_2_2,a\n1,2,3,4,5",
    ]
    for _ in range(24):
        header = rng.sample(list(HEADER_TO_COLUMN), rng.choice([16, 16, 12]))
        header += rng.choices(extra_headers, k=rng.choice([0, 3, 16]))
        rng.shuffle(header)
        lines = [
            ",".join(
                rng.choices(
                    cells,
                    k=_choose_usual_or_edge_case(rng, len(header), 1, len(header) + 1),
                )
            )
            for _ in range(8)
        ]
        lines += ["", lines[0], lines[1] + '"', '"a"b' + lines[2]]
        bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
        line_ending = rng.choice(["\n", "\r\n"])
        bodies.append(
            bom + line_ending.join([",".join(header), *rng.sample(lines, len(lines))])
        )
    sheets = ["Norte", "Nacional"]
    return [
        make_upload(
            FIRST_ID + index,
            body,
            sheet=rng.choice(sheets),
            uploaded_at=may_timestamp(rng.randint(1, 3)),
        )
        for index, body in enumerate(bodies + bodies[-8:])
    ]


def _make_approval_rows(rng: Random) -> list[dict]:
    values = [52.5, 53.5, 50.0, 49.99, 100.0, 100.4, -0.2, 0.0, NAN, INF, None]
    return [
        {
            "sheet": sheet,
            "survey_date": _choose_usual_or_edge_case(
                rng, may_date(7 * rng.randint(-5, 3)), None
            ),
            "approval": rng.choice(values),
            "approval_governor": rng.choice(values) if sheet else None,
            "approval_mayor": rng.choice([NAN, None]),
        }
        for sheet in rng.choices(SHEETS, k=70)
    ]


def _make_capture_tables(rng: Random) -> dict[str, list[dict]]:
    def random_id(max_offset: int) -> int:
        return FIRST_ID + rng.randint(0, max_offset)

    def random_timestamp():
        return _choose_usual_or_edge_case(
            rng, may_timestamp(1, rng.choice([-30, -1, 0, 0, 1, 1.001])), None
        )

    forms = []
    for index in range(40):
        start_day = rng.randint(-10, 20)
        dates = {
            "start_date": _choose_usual_or_edge_case(rng, may_date(start_day), None),
            "end_date": may_date(start_day + rng.randint(-1, 4)),
        }
        forms.append(
            {
                "form_id": FIRST_ID + index,
                "race_id": _choose_usual_or_edge_case(rng, random_id(2), None),
                **dates,
            }
        )
    return {
        "survey_forms": forms,
        "survey_designs": [
            {"form_id": random_id(44), "n_resp": rng.choice([500, 801, 0, None])}
            for _ in range(45)
        ],
        "result_entries": [
            {
                "entry_id": FIRST_ID + index,
                "form_id": _choose_usual_or_edge_case(rng, random_id(44), None),
                "created_at": random_timestamp(),
            }
            for index in range(110)
        ],
        "result_votes": [
            {
                "entry_id": random_id(115),
                "party": rng.choice(["Rojo", "rojo", "Azul", "Gris", None]),
                "pct": _choose_usual_or_edge_case(
                    rng, rng.choice([20.0, 30.25, 41.1]), 0.0, -1.0, NAN, -INF, None
                ),
                "created_at": random_timestamp(),
            }
            for _ in range(330)
        ],
        "party_colours": [
            {"party_name": "Rojo", "colour": "#F00"},
            {"party_name": "Azul"},
            {"party_name": "Gris", "colour": ""},
        ],
    }


def _make_sampler_tables(rng: Random) -> dict[str, list[dict]]:
    runs, chains = [], []
    for run_index in range(24):
        labels = [
            f"x[{day},{option}]" for day in (1, 2, 3, 4) for option in (1, 2, 3, 4, 5)
        ]
        labels += [
            "alpha",
            "x[01,1]",
            "x[1, 2]",
            "x[0,1]",
            "x[10000,1]",
            "x[2,1]",
            "x[3,1]\n",
            None,
        ]
        options = [
            "can_Ana",
            "can_Beto",
            "Ana",
            "can_can_Caro",
            "can_Otro",
            "can_Una opción muy larguísimamente",
            None,
        ]
        run_day = rng.randint(1, 3)
        runs.append(
            {
                "run_id": FIRST_ID + run_index,
                "race_id": _choose_usual_or_edge_case(
                    rng, FIRST_ID + rng.randint(0, 4), 1 - FIRST_ID
                ),
                "run_date": may_date(run_day),
                "first_start": may_date(run_day - rng.choice([2, 3, 3, 6])),
                "horizon": may_date(run_day + rng.choice([0, 0, 1])),
                "option_labels": rng.sample(options, rng.choice([4, 5, 6])),
                "colours": rng.choices(["#111", "#222", None], k=rng.choice([2, 6])),
                "node_labels": rng.sample(labels, len(labels)),
            }
        )
        for sim in rng.sample(range(-5, 9000, 7), rng.choice([0, 1, 2, 15, 15])):
            theta_pool = [0.125, 0.25, 0.405] if run_index % 3 else [0.5]
            n_values = _choose_usual_or_edge_case(rng, len(labels), 0, 9, 30)
            thetas = [
                _choose_usual_or_edge_case(rng, rng.choice(theta_pool), NAN, INF, None)
                for _ in range(n_values)
            ]
            chains += [
                {"run_id": FIRST_ID + run_index, "sim": sim, "thetas": thetas}
            ] * _choose_usual_or_edge_case(rng, 1, 3)
    return {"sampler_runs": runs[1:], "sampler_chains": chains}
