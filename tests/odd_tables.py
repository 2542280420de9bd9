"""A small synthetic clinical dataset covering the edge cases that the schemas allow."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from carekin.sources.schemas import TABLE_SCHEMAS

LEAST, GREATEST = -(2**63), 2**63 - 1
# Includes IDs that collide with an age decade or concept ID, and the int64 boundary values.
REGULAR_PERSON_IDS = [
    LEAST,
    -7,
    0,
    10,
    20,
    101,
    2**53,
    2**53 + 1,
    GREATEST,
    *range(1000, 1040),
]
DUPLICATE_PERSON_IDS = list(range(5000, 5014))
NEAR_DUPLICATE_PERSON_IDS = list(range(6000, 6005))
PERSON_IDS_WITHOUT_RECORDS = [7000, 7001, 7002]
LONER, STRANGER = 8000, 9999

DIAGNOSIS_IDS = [20, *range(101, 125)]
DRUG_IDS = [*range(801, 820), GREATEST]
LAB_IDS = list(range(601, 611))
# Duplicate names, and names that differ only in case, whitespace or Unicode normalization form.
CONCEPT_NAMES = [
    "Flu",
    "Flu",
    "flu",
    "Flu ",
    "Caf\u00e9",
    "Cafe\u0301",
    "\U0001f9a0",
    "\uff21",
    'a,"b"',
]
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        "NULL",
        "null",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
    ),
    *(
        "tab\there",
        "two\nlines",
        "dos\r\nlines",
        "mac\rline",
        "\n",
        "#note",
        "\u00e4\u4e2d",
        "\\N",
    ),
    *(
        " ",
        "\t",
        "nul\0",
        "\r",
        "\r\n",
        "line\u2028break\x85",
        "\ufeffmark",
        '",',
        ' "a" ',
    ),
]
# Synthetic scoring output with deliberately malformed lines and boundary values.
EDGE_CASE_PREDICTION_LINES = [
    *(
        "",
        " \t",
        "(1,NaN)",
        "(0,NaN)",
        "(2,0.5)",
        "(1,1.5)",
        "(1,-0.1)",
        "(1,+0.1)",
        "(1, 0.5)",
    ),
    *(
        "(1,0.5",
        "(1,.5)",
        "(1,1.)",
        "(1,0.5)(0,0.2)",
        "(1,\u0660.5)",
        "(1,1e999)",
        "(1,0.5d)",
        "(",
    ),
    *("(1,0.5)\n", "(1,0.5)\r", "\u00a0(1,0.5)", "INFO done"),
    *(" (1,0.50)\t", "(0,5E-1)", "(0,1e-999)", "(1,1)", "(0,0)", "(0,001.0)"),
    *("(1,0.3)", "(0,0.29999999999999993)", "(1,0.8999999999999999)"),
]

_TYPES = {
    "BIGINT": (pa.int64(), 0),
    "INT": (pa.int32(), 0),
    "STRING": (pa.string(), "x"),
    "DATE": (pa.date32(), date(2020, 1, 1)),
    "DECIMAL(14,3)": (pa.decimal128(14, 3), Decimal(0)),
    "TIMESTAMP_NTZ": (pa.timestamp("us"), datetime(2024, 12, 31)),
}
_DATES = [
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2023, 12, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
]

Tables = dict[str, list[dict]]


def columns(table: str) -> list[list[str]]:
    return [
        column.split() for column in " ".join(TABLE_SCHEMAS[table].split()).split(", ")
    ]


def row(table: str, *leading_values, **overrides) -> dict:
    """Build a row from the given values, using defaults for other required columns and null elsewhere."""
    defaults = {
        name: _TYPES[sql_type][1] if required else None
        for name, sql_type, *required in columns(table)
    }
    return defaults | dict(zip(defaults, leading_values)) | overrides


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _TYPES[sql_type][0]) for name, sql_type, *_ in columns(table)]
    )
    return pa.Table.from_pylist(rows, schema)


def write(output_dir: Path, tables: Tables) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)


def shuffle_rows(tables: Tables) -> Tables:
    return {
        table: random.Random(1).sample(rows, len(rows))
        for table, rows in tables.items()
    }


def build(seed: int = 0) -> Tables:
    rng = random.Random(seed)
    return {
        **_make_vocabulary_tables(rng),
        **_make_person_tables(rng),
        **_records(rng),
        **_make_job_inputs(rng),
    }


def _make_vocabulary_tables(rng: random.Random) -> Tables:
    vocabularies = {
        1: DIAGNOSIS_IDS,
        8: DRUG_IDS,
        6: LAB_IDS,
        12: [1201, 1202],
        13: [1301, 1302, 1303],
    }
    vocabularies |= {0: [0], 76: [7601, 7602]}
    deprecated_ids = range(115, 125)
    concept_rows = [
        row(
            "concept",
            id,
            rng.choice([*CONCEPT_NAMES, f"name {id}"]),
            vocabulary_id=vocabulary_id,
        )
        | {"invalid_reason": "U" if id in deprecated_ids else None}
        for vocabulary_id, ids in vocabularies.items()
        for id in ids
    ]
    concept_rows += [
        row("concept", id, "unused", vocabulary_id=1) for id in (197, 198, 199)
    ]
    ancestors = [(101, id, 2, rng.choice([1, 2, None])) for id in DIAGNOSIS_IDS]
    ancestors += [(102, 103, 1, 1)] * 2
    ancestors += [(1301, 1302), (601, 602), (101, 801), (801, 802), (404, 102)]

    parent_edges = [
        *zip(range(101, 112), range(102, 113)),
        (101, 105),
        (803, 804),
        (804, 803),
        (805, 805),
    ]
    # A branching chain, a cycle with an incoming edge, a self-loop and two dead ends.
    replacement_edges = [
        (115, 116),
        (116, 117),
        (117, 104),
        (117, 103),
        (117, 55),
        (118, 119),
        (119, 118),
    ]
    replacement_edges += [(120, 118), (121, 121), (122, 123), (124, 404), (103, 104)]
    edges = [(*pair, 1) for pair in parent_edges] + [
        (*pair, 2) for pair in replacement_edges
    ]
    edges += [
        (601, 602, 3),
        (601, 602, 4),
        (102, 199, 3),
        (102, 199, 3),
        (101, 801, 3),
        (101, 103, 99),
    ]
    edges += [(1301, 1303, 3), (1201, 1202, 3)]
    soft_deleted_rows = [
        row("concept_relationship", *edge, invalid_reason="D")
        for edge in [(123, 101, 2), (113, 101, 1)]
    ]
    relationship_types = [
        (1, "Has kind", 1, 1),
        (2, "Replaced by"),
        (3, "Seen with"),
        (4, "Seen with"),
    ]
    return {
        "concept": concept_rows,
        "concept_ancestor": [row("concept_ancestor", *pair) for pair in ancestors],
        "concept_relationship": [row("concept_relationship", *edge) for edge in edges]
        + soft_deleted_rows,
        "relationship_type": [
            row("relationship_type", *values) for values in relationship_types
        ],
    }


def _make_person_tables(rng: random.Random) -> Tables:
    birth_years = [1900, 1950, 1955, 1984, 2004, 2005, 2017, 2027, 2039]
    person_rows = [
        row("person", id, rng.choice([1201, 1202, 1202, 0]), rng.choice(birth_years))
        | {"race_concept_id": rng.choice([None, 0, 1301, 1302, 1302, 404])}
        for id in REGULAR_PERSON_IDS + PERSON_IDS_WITHOUT_RECORDS
    ]
    person_rows += [
        row("person", id, 1201, 1950, race_concept_id=1301)
        for id in DUPLICATE_PERSON_IDS + NEAR_DUPLICATE_PERSON_IDS
    ]
    person_rows += [row("person", LONER, 77, 1700, race_concept_id=77)]
    deceased_ids = [
        *rng.sample(REGULAR_PERSON_IDS, 22),
        *DUPLICATE_PERSON_IDS[::3],
        LONER,
        STRANGER,
    ]
    death_rows = [
        row("death", id, _random_date(rng)) for id in deceased_ids + deceased_ids[:12]
    ]
    return {"person": person_rows, "death": death_rows + death_rows[:3]}


def _records(rng: random.Random) -> Tables:
    edge_case_concepts = [0, 404, 7601, LEAST, 101, 801, 1201]
    tables = {}
    concepts_by_table = {
        "condition_occurrence": DIAGNOSIS_IDS,
        "drug_exposure": DRUG_IDS,
        "observation": LAB_IDS,
    }
    for table, domain_concepts in concepts_by_table.items():
        person_concepts = [
            (
                id,
                rng.choice(
                    domain_concepts[:4] * 6 + domain_concepts * 2 + edge_case_concepts
                ),
            )
            for id in [*REGULAR_PERSON_IDS, STRANGER]
            for _ in range(rng.choice([0, 3, 6, 12]))
        ]
        person_concepts += [
            (id, concept)
            for id in DUPLICATE_PERSON_IDS
            for concept in domain_concepts[:4]
        ]
        person_concepts += [
            (id, concept)
            for n, id in enumerate(NEAR_DUPLICATE_PERSON_IDS)
            for concept in domain_concepts[n + 2 : n + 6]
        ]
        person_concepts += [(1000, concept) for concept in domain_concepts * 3] + [
            (STRANGER + 1, 505)
        ]
        record_ids = [LEAST, GREATEST, *range(-3, len(person_concepts))]
        rows = [
            row(table, id, *pair, _random_date(rng))
            | _make_record_fields(table, id, rng)
            for id, pair in zip(record_ids, person_concepts)
        ]
        tables[table] = rows + rng.sample(rows, 25)
    return tables


def _make_record_fields(table: str, record_id: int, rng: random.Random) -> dict:
    source_value = rng.choice([None, "", "a1", "A1", "a1 "])
    if table == "condition_occurrence":
        return {
            "condition_source_value": source_value,
            "condition_end_date": rng.choice([None, _random_date(rng)]),
        }
    if table == "drug_exposure":
        sig = EDGE_CASE_STRINGS[record_id % len(EDGE_CASE_STRINGS)]
        return {
            "drug_source_value": source_value,
            "sig": sig,
            "quantity": rng.choice([None, -1, 2**31 - 1]),
        }
    values = [None, *map(Decimal, ["-1", "2", "2.5", "3", "3.001", "99999999999.999"])]
    return {
        "observation_source_value": source_value,
        "value_as_number": rng.choice(values),
        "range_low": rng.choice([None, Decimal(2), Decimal(2), Decimal(2), Decimal(4)]),
        "range_high": Decimal(3),
        "unit_concept_id": rng.choice([None, 7602]),
    }


def _make_job_inputs(rng: random.Random) -> Tables:
    cohort_ids = [
        *rng.sample(REGULAR_PERSON_IDS, 25),
        *DUPLICATE_PERSON_IDS[1:],
        LONER,
        PERSON_IDS_WITHOUT_RECORDS[0],
        STRANGER,
        None,
    ]
    lookups = [
        (10, "Minimum"),
        (10, "Minimum"),
        (10, "Cosine"),
        (GREATEST, "Jaccard"),
        (0, "RandomWalk"),
    ]
    lookups += [
        (20, None),
        (20, "cosine"),
        (5003, "Jaccard "),
        (5013, "Jaccard"),
        (None, "Cosine"),
    ]
    lookups += [
        (-10, "Minimum"),
        (STRANGER, "RandomWalk"),
        (LONER, "Cosine"),
        (LONER, "RandomWalk"),
    ]
    requests = [
        row("lookup_request", n, person_id=id, metric=m)
        for n, (id, m) in enumerate(lookups)
    ]
    lines_by_run = {
        "ward": EDGE_CASE_PREDICTION_LINES
        + [f"({rng.randint(0, 1)},{rng.randint(0, 10) / 10})" for _ in range(80)],
        "Ward": [
            f"({n % 2},{rng.random() * (0.7 + n % 2 * 0.3):.4E})" for n in range(600)
        ],
        "one label": ["(0,0.1)", "(0,0.2)"],
        "one score": ["(0,0.5)", "(1,0.5)", "(1,0.5)"],
        "upside down": ["(0,0.9)", "(1,0.1)"],
        "aborted": ["(1,NaN)", "oops"],
    }
    return {
        "cohort_list": [row("cohort_list", id) for id in cohort_ids + cohort_ids[-4:]],
        "lookup_request": requests + requests[:2],
        "prediction_line": [
            row("prediction_line", run, n, text)
            for run, lines in lines_by_run.items()
            for n, text in enumerate(lines, 1)
        ],
    }


def _random_date(rng: random.Random) -> date:
    return rng.choice(
        [*_DATES, *[date(2021, 6, 1) + timedelta(rng.randrange(1300))] * 5]
    )
