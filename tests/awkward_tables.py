"""Small test tables covering edge cases. All rows, including the malformed ones, are synthetic."""

import random
from datetime import datetime
from math import inf, nan

from tallyhouse.census.records import CATEGORY_COLUMNS, FIELD_NAMES
from tallyhouse.sources import tables

DEFAULT_TRIP = {
    "vendorid": 1,
    "tpep_pickup_datetime": datetime(2024, 1, 8, 9, 30),
    "passenger_count": 1,
    "trip_distance": 2.0,
    "pulocationid": 1,
    "dolocationid": 2,
    "fare_amount": 10.0,
    "tip_amount": 2.0,
    "total_amount": 12.5,
}

ZONES = [
    (1, "Northam", "Mill Lane", "Inner"),
    (2, "Northam", "Mill Lane", "inner"),
    (3, "Northam", ' The "Old", Dock\\ ', None),
    (4, "N/A", "two\nlines", "Outer"),
    (5, "EWR", "Airfield", "Outer"),
    (6, "Unknown", None, None),
    (7, None, "Nowhere", "Outer"),
    (8, "", "", ""),
    (9, "007", "灯台 Côte", "Outer"),
    (10, "a=b%20 ", "#1", "Outer"),
    (11, "Northam", "Eleven", "Inner"),
    (12, "Northam", "Twelve", "Inner"),
    (13, "Northam", "Thirteen", "Inner"),
    (14, "Northam", "Fourteen", "Inner"),
    (132, "Sûrrey", "Terminal", "Airports"),
    (5_000_000_000, "Sûrrey", "Beyond", "Outer"),
]

ZONE_LINES = [
    "",
    "   ",
    '"LocationID","Borough","Zone","service_zone"',
    '1,"Northam","Mill, Upper","Inner"',
    '1,"Northam","The ""New"" Mill",',
    "",
    '20,"","  Padded  ",Outer,extra,fields',
    "21,Eastby",
    "21,Eastby",
    '"22",Eastby,back\\slash,"灯台"',
    "+23,Eastby,Signed,Outer",
    "-4,Eastby,Negative,Outer",
    " 24,Eastby,Padded id,Outer",
    "2147483647,Eastby,Largest,Outer",
    "2147483648,Eastby,Too large,Outer",
    "2.5,Eastby,Fraction,Outer",
    "٣,Eastby,Other digits,Outer",
    "#25,Eastby,Hash,Outer",
    ",,,",
    '"LocationID","Borough","Zone","service_zone"',
]

_TIMES = [
    None,
    datetime(2024, 1, 5, 23, 59, 59, 999999),
    datetime(2024, 1, 6),
    datetime(2024, 1, 7, 23, 0),
    datetime(2024, 1, 8, 0, 0, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(1969, 12, 31, 23, 15),
    *(datetime(2024, 1, 9, hour, 5) for hour in range(4, 18)),
]

_CATEGORIES = [
    "a",
    " a",
    "a  ",
    "A",
    "b",
    "b",
    "?",
    " ? ",
    "",
    "  ",
    None,
    "\ta",
    " a",
    "é",
    "é",
    "x=y",
]


def _generate_trips(rng, count):
    zone_ids = [zone[0] for zone in ZONES] + [138, 999, None]
    random_trips = [
        {
            "vendorid": rng.choice([1, 2, None]),
            "tpep_pickup_datetime": rng.choice(_TIMES),
            "store_and_fwd_flag": rng.choice(["Y", "", None]),
            "passenger_count": rng.choice([1, 1, 2, 3, 4, 5, 0, None]),
            "trip_distance": rng.choice(
                [0.99, 1.0, 4.99, 5.0, 14.99, 15.0, 1e5, 0.0, None]
            ),
            "pulocationid": rng.choice(zone_ids),
            "dolocationid": rng.choice(zone_ids),
            "fare_amount": rng.choice(
                [
                    0.01,
                    4.99,
                    5.0,
                    5.01,
                    15.0,
                    30.0,
                    3000.0,
                    3000.5,
                    0.0,
                    -0.0,
                    -7.0,
                    None,
                ]
            ),
            "tip_amount": rng.choice([0.0, 1.0, 2.37, -1.13, None]),
            "total_amount": rng.choice(
                [0.01, 8.0, 8.01, 20.0, 77.7, 3100.0, 3100.0, 4000.25, -8.0, None]
            ),
        }
        for _ in range(count)
    ]
    non_finite_trips = [
        DEFAULT_TRIP | {"pulocationid": 9, "trip_distance": 0.5, column: value}
        for column in ("fare_amount", "trip_distance", "total_amount", "tip_amount")
        for value in (nan, nan, inf, -inf)
    ]
    return random_trips + non_finite_trips + [DEFAULT_TRIP] * (count // 2) + [{}]


def _generate_census_record(rng, categories):
    record = {name: rng.choice(categories) for name in CATEGORY_COLUMNS}
    record |= {
        "race": None,
        "sex": " same ",
        "age": rng.choice([0, 17, 40, 65, 99, 100, 104, -1, -100, None]),
        "fnlwgt": rng.choice([1, 50_000, 2_147_483_647]),
        "education_num": rng.randint(1, 16),
        "capital_gain": rng.choice([0, 0, 900]),
        "capital_loss": 0,
        "hours_per_week": rng.choice([49] * 19 + [None]),
    }
    is_high_income = rng.random() < record["education_num"] / 24
    incomes = (
        [">50K", "  >50K "]
        if is_high_income
        else ["<=50K", " <=50K", ">50K.", ">50k", "\t>50K", "", None]
    )
    return record | {"income": rng.choice(incomes)}


def _generate_census(rng):
    records = [_generate_census_record(rng, _CATEGORIES) for _ in range(400)]
    complete_record = records[0] | {"age": 30, "hours_per_week": 49}
    # These values are in code point order; sorting by UTF-16 code unit would reverse them.
    tied_records = [
        complete_record | {"workclass": value} for value in ("Ａ", "\U0001f600")
    ]
    return records + tied_records + [complete_record] * 200


def _generate_census_lines(records):
    def format_line(record, **overrides):
        values = [(record | overrides)[name] for name in FIELD_NAMES]
        return ", ".join("" if value is None else str(value) for value in values)

    base_record = records[0]
    overrides = [
        {"age": "+7"},
        {"age": "-2147483648"},
        {"age": "0" * 30 + "7"},
        {"fnlwgt": "2147483648"},
        {"education_num": "1e3", "capital_gain": "?"},
        {"education_num": "9223372036854775808"},
        {"education_num": "-.5"},
        {"capital_loss": "\t4"},
        {"capital_loss": "4\n"},
        {"hours_per_week": "٣"},
        {"workclass": '"a, b"'},
        {"workclass": '"a"'},
    ]
    malformed_lines = [
        "",
        "   ",
        "\t",
        "end of batch",
        "," * 14,
        "," * 15,
        format_line(base_record) * 2,
        format_line(base_record)[:20],
    ]
    return [
        *map(format_line, records),
        *(format_line(base_record, **override) for override in overrides),
        *malformed_lines,
    ]


def _generate_scores(rng):
    def make_rows(model_name, count, score_fn, label_fn):
        return [
            {"model_name": model_name, "score": score_fn(), "label": label_fn()}
            for _ in range(count)
        ]

    def random_label():
        return rng.randint(0, 1)

    return [
        *make_rows("distinct", 300, rng.random, random_label),
        *make_rows(
            "tied",
            300,
            lambda: rng.choice([0.0, -0.0, 0.5, 0.5, 0.5, 1.0]),
            random_label,
        ),
        *make_rows(
            "Tied",
            40,
            lambda: rng.choice([-inf, -3.0, 1e-300, 0.5 + 1e-15, 0.5, 7e300, inf]),
            random_label,
        ),
        *make_rows("flat", 20, lambda: 0.3, random_label),
        *make_rows("no positives", 10, rng.random, lambda: 0),
        *make_rows("no negatives", 10, rng.random, lambda: 1),
        *make_rows("unusable", 5, lambda: nan, random_label),
        *make_rows("", 5, rng.random, random_label),
        *make_rows(
            None,
            60,
            lambda: rng.choice([None, nan, 0.2, 0.9]),
            lambda: rng.choice([0, 1, 2, -1, None]),
        ),
    ]


def _generate_gradients(rng):
    def random_vector(length):
        return [rng.randint(-64, 64) / 8 for _ in range(length)]

    gradients_by_round = [
        {worker: random_vector(8) for worker in range(4)},
        {worker: random_vector(11) for worker in range(3)},
        {worker: random_vector(2) for worker in range(5)},
        {0: random_vector(3)},
        {1: random_vector(4), 2: random_vector(4)},
        {0: [], 1: []},
        {0: [nan, 1.0, inf, -inf], 1: [2.0, nan, -inf, 0.0], 2: [3.0, 4.0, 5.0, 6.0]},
        {0: None, 1: random_vector(2)},
        {0: None},
        {0: [1.0, None, nan], 1: random_vector(3)},
        {0: random_vector(3), 1: random_vector(2)},
        {0: [], 1: random_vector(1)},
        {worker: random_vector(5000) for worker in range(3)},
        {0: random_vector(4096), 1: random_vector(4097)},
        {0: random_vector(3000), 1: [*random_vector(2999), None]},
        {worker: random_vector(3) for worker in range(300)},
        {worker: random_vector(5) for worker in (-(2**31), -1, 0, 70_000, 2**31 - 1)},
    ]
    rows = [
        {"round_id": round_id, "worker": worker, "gradient": gradient}
        for round_id, worker_gradients in enumerate(gradients_by_round)
        for worker, gradient in worker_gradients.items()
        for _ in range(3 if worker == 0 else rng.choice([1, 1, 2]))
    ]
    rows += [rows[0]] * 200
    rng.shuffle(rows)
    return rows


def _matrix(rng):
    vectors = [[rng.gauss(0, 1) for _ in range(49)] + [0.1] for _ in range(300)]
    tail = vectors[0][2:]
    edge_cases = [None, [], [1.0], [1.0, 2.0, 3.0, *tail], [1.5, -1.5, *tail]]
    edge_cases += [
        [1.0, 2.0, *tail[:-1], value] for value in (None, nan, inf, -inf)
    ] + [[None, -inf, *tail]]
    return vectors + edge_cases + [vectors[1]] * 20


def _number_lines(lines):
    return [
        {"line_id": 10 * index - 20, "line": line} for index, line in enumerate(lines)
    ]


def build_tables():
    """Return a mapping from each table to its test rows."""
    rng = random.Random(7)
    census = _generate_census(rng)
    intake = [
        _generate_census_record(rng, [*_CATEGORIES, "unseen"]) | {"race": "new"}
        for _ in range(60)
    ]
    return {
        tables.TRIPS: _generate_trips(rng, 1200),
        tables.LATE_TRIPS: _generate_trips(rng, 60),
        tables.ZONES: [
            dict(zip(("locationid", "borough", "zone", "service_zone"), zone))
            for zone in ZONES
        ],
        tables.ZONE_LINES: _number_lines(ZONE_LINES),
        tables.CENSUS: [
            {"record_id": index, **record} for index, record in enumerate([*census, {}])
        ],
        tables.CENSUS_LINES: _number_lines(_generate_census_lines(census)),
        tables.CENSUS_INTAKE: [
            {"intake_id": index, **record} for index, record in enumerate([*intake, {}])
        ],
        tables.SCORE_LOG: [
            {"score_id": index, **row}
            for index, row in enumerate(_generate_scores(rng))
        ],
        tables.GRADIENTS: _generate_gradients(rng),
        tables.FEATURE_MATRIX: [
            {"sample_id": index, "features": row}
            for index, row in enumerate(_matrix(rng))
        ],
    }
