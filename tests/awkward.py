"""Small test tables that use the standard schemas and consist mostly of edge-case values.

All passengers, lines and corrupt values are synthetic.
"""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowsmith.plans.feature_tables import BASE_COLUMN_TYPES
from rowsmith.plans.passengers import (
    SPENDING_COLUMNS,
    ID,
    LABEL,
    LABELLED_TYPES,
    PASSENGER_TYPES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_CHOICES = {
    "home_planet": [
        "Ora",
        "Ora",
        "ora",
        "Ora ",
        "",
        "NA",
        "Örä",
        "🚀",
        "￮",
        None,
        None,
        None,
    ],
    "cryo_sleep": [True, False, False, None],
    "cabin": [
        *(
            "A/1/P",
            "B/2/S",
            "F/7/S",
            "G/0/S",
            "T/ 3 /P",
            "F/1e2/S",
            "F/-1.5/P",
            "F/12d/P",
        ),
        *(
            "F/inf/s",
            "F//P",
            "F/P",
            "F/4/P/upper",
            "F/4/",
            "/",
            "",
            "S",
            "unassigned",
            None,
            None,
        ),
    ],
    "destination": [
        "X 1.5-a",
        "X 1.5-a",
        "a`b",
        'Dock "9", Ring\\2',
        "two\nlines",
        None,
        None,
    ],
    "age": [
        0.0,
        5.0,
        5.5,
        12.0,
        18.0,
        35.0,
        55.0,
        55.5,
        120.0,
        121.0,
        -1.0,
        math.nan,
        None,
    ],
    "vip": [True, False, None],
    **dict.fromkeys(
        SPENDING_COLUMNS,
        [0.0, 0.0, -0.0, 3.25, 70.0, 1234.5, 9e6, -8.0, math.nan, None],
    ),
    "full_name": [
        "Ann Lee",
        " x ",
        "",
        "NA",
        'a,"b"\\',
        "r\r\nn",
        "c\rr",
        "#1",
        "é" * 9000,
        None,
    ],
}
_SUFFIXES = {
    "home_planet": ["ilmorae", "quorath", "tarvenn"],
    "destination": ["31_oshtari_c", "krx_j204_7_18", "numbra_4f"],
    "cabin_deck": list("abcdefgt"),
    "cabin_side": list("ps"),
    "age_group": ["0_5", "13_18", "19_35", "36_55", "55_plus", "6_12"],
}
_START = datetime(2026, 3, 1, tzinfo=UTC)


def write_edge_case_tables(output_dir: Path) -> None:
    """Write every query input table to ``output_dir`` as Parquet."""
    rng = random.Random(7)
    archive = _passengers(rng, 150, labels=[True, False, None])
    feature_types = BASE_COLUMN_TYPES | {
        f"{f}_{s}": "int" for f in _SUFFIXES for s in _SUFFIXES[f]
    }
    categories = [("home_planet", "Ora"), ("destination", "a`b"), ("cabin_deck", "F")]
    categories += [("cabin_side", "P"), ("cabin_side", "Ora "), ("age_group", "0-5")]
    numeric_columns = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    timestamp_types = {"changed_at": "timestamp", "received_at": "timestamp"}
    tables = {
        "train_passengers": (
            LABELLED_TYPES,
            _passengers(rng, 301, labels=[True, False]),
        ),
        "test_passengers": (PASSENGER_TYPES, _passengers(rng, 120, labels=[None])),
        "archive_passengers": (LABELLED_TYPES, archive),
        "archive_train_features": (
            feature_types,
            _features(rng, archive, labelled=True),
        ),
        "archive_test_features": (
            {name: dtype for name, dtype in feature_types.items() if name != LABEL},
            _features(rng, archive, labelled=False),
        ),
        "manifest_updates": (
            {"update_id": "bigint"} | PASSENGER_TYPES | timestamp_types,
            _generate_updates(rng),
        ),
        "manifest_lines": (
            {
                "line_id": "bigint",
                "file_name": "string",
                "line_no": "int",
                "line_text": "string",
            },
            _generate_manifest_lines(rng),
        ),
        "score_log": (
            {
                "score_id": "bigint",
                "model_name": "string",
                ID: "string",
                "split_name": "string",
            }
            | {"score": "double", "scored_at": "timestamp"},
            _generate_scores(rng, archive),
        ),
        "known_categories": (
            {"feature": "string", "category": "string"},
            [
                {"feature": feature, "category": category}
                for feature, category in categories
            ],
        ),
        "lineitem": (
            dict.fromkeys(numeric_columns, "double"),
            [
                dict(
                    zip(
                        numeric_columns,
                        [i % 2, 1e5 + rng.random(), rng.choice(_CHOICES["spa"]), None],
                    )
                )
                for i in range(200)
            ],
        ),
    }
    csv_tables = {
        "test": tables["test_passengers"],
        **{
            f"{name}_features": tables[f"archive_{name}_features"]
            for name in ("train", "test")
        },
    }
    file_types = {"file_id": "bigint", "folder": "string", "content": "string"}
    tables["csv_files"] = (file_types, _generate_csv_files(rng, csv_tables))
    for name, (types, rows) in tables.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _passengers(rng: random.Random, count: int, labels: list) -> list[dict]:
    """Generate passengers with a few malformed IDs, skewed so that a third are in group 007."""
    groups = [
        "007" if i % 3 == 0 else str(rng.randrange(count // 3))
        for i in range(count - 3)
    ]
    ids = [
        "solo",
        "_9",
        "99999999999999999999_1",
        *(f"{g}_{i}" for i, g in enumerate(groups)),
    ]
    return [
        {
            ID: passenger_id,
            **{name: rng.choice(values) for name, values in _CHOICES.items()},
        }
        | {LABEL: rng.choice(labels)}
        for passenger_id in ids
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, repeat one to make up about a third of the result, and shuffle."""
    combined = rows + rng.sample(rows, len(rows) // 10) + [rows[5]] * (len(rows) // 2)
    return rng.sample(combined, len(combined))


def _random_timestamp(rng: random.Random) -> datetime:
    return _START + timedelta(
        days=rng.randrange(3), microseconds=rng.choice([-1, 0, 5 * 10**10])
    )


def _features(rng: random.Random, archive: list[dict], labelled: bool) -> list[dict]:
    split_records = [
        record for record in archive if (record[LABEL] is not None) == labelled
    ]
    rows = []
    for record in split_records[:-4] + rng.sample(archive, 12):
        group = record[ID].partition("_")[0]
        row = dict.fromkeys(BASE_COLUMN_TYPES, 0) | {
            ID: record[ID],
            LABEL: record[LABEL],
            "age": 30.0,
        }
        row["group_id"] = rng.choice(
            [group, group, group.lstrip("0"), f" +{group} ", "7.0"]
        )
        for feature, suffixes in _SUFFIXES.items():
            active_suffix = rng.choice(suffixes)
            row |= {
                f"{feature}_{suffix}": int(suffix == active_suffix)
                for suffix in suffixes
            }
        row |= {
            "cryo_sleep": rng.randrange(2),
            "cabin_num": rng.choice([0, 1, 2, 7, 100]),
        }
        for name in rng.sample(sorted(set(row) - {ID}), rng.choice([0, 0, 1, 12, 38])):
            dtype = BASE_COLUMN_TYPES.get(name, "int")
            edge_values = {
                "double": _CHOICES["age"],
                "boolean": [True, False, None],
                "string": [None],
            }
            row[name] = rng.choice(edge_values.get(dtype, [None, None, -1, 0, 1, 2]))
        rows.append(row | {"is_alone": 1})
    return _add_duplicates(rng, rows)


def _generate_updates(rng: random.Random) -> list[dict]:
    records = [
        record for _ in range(3) for record in _passengers(rng, 60, labels=[None])
    ]
    updates = [
        record
        | {
            "update_id": update_id,
            "changed_at": _random_timestamp(rng),
            "received_at": _random_timestamp(rng),
        }
        | ({ID: None} if update_id % 17 == 0 else {})
        for update_id, record in enumerate(records)
    ]
    return _add_duplicates(rng, updates)


def _generate_manifest_lines(rng: random.Random) -> list[dict]:
    edge_values = [
        "NA",
        "n/a",
        "None",
        "",
        " TRUE ",
        "maybe",
        " 1.5e1 ",
        "12d",
        "1,5",
        " ",
        "Null",
    ]
    texts = [
        None,
        "",
        " ",
        ",,,,,,,,,,,,,",
        '1_1,"open,,,,,,,,,,,,',
        '1_2,O"Neil,,,,,,,,,,,,',
    ]
    for record in _passengers(rng, 200, labels=[True, False, None]):
        fields = list(record.values())
        for position in rng.sample(range(14), rng.choice([0, 1, 2])):
            fields[position] = rng.choice(edge_values)
        fields = rng.choice([fields] * 8 + [fields[:9], [*fields, "more"]])
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        texts.append(buffer.getvalue().removesuffix("\r\n"))
    file_names = ["a.csv", "A.csv", ""]
    lines = [
        {
            "line_id": i,
            "file_name": file_names[i % 3],
            "line_no": len(texts) - i,
            "line_text": text,
        }
        for i, text in enumerate(texts)
    ]
    return _add_duplicates(rng, lines)


def _generate_csv_files(rng: random.Random, tables: dict[str, tuple]) -> list[dict]:
    """Serialize each table to CSV files with varying dialect, column order and malformed values."""
    edge_values = [
        "#N/A",
        "<NA>",
        "",
        " TRUE ",
        "yes",
        " 1.5e1 ",
        "12d",
        "0.5",
        "1.0",
        "1,250.0",
    ]
    contents = [("only a header", 'Name,name,"a.b"')]
    for folder, (types, rows) in tables.items():
        for part in range(3):
            columns = list(types)[:: -1 if part == 1 else 1]
            records = [[row[name] for name in columns] for row in rows[part::3]]
            for record in rng.sample(records, 6):
                record[rng.randrange(len(columns))] = rng.choice(edge_values)
            records += [[], records[0][:5], [*records[1], ""], [None, *records[2][1:]]]
            buffer = io.StringIO()
            quoting = csv.QUOTE_ALL if part == 2 else csv.QUOTE_MINIMAL
            csv.writer(buffer, quoting=quoting).writerows([columns, *records])
            contents.append((folder, buffer.getvalue()[: -2 if part == 2 else None]))
    return [
        {"file_id": file_id, "folder": folder, "content": content}
        for file_id, (folder, content) in enumerate(contents, start=2)
    ]


def _generate_scores(rng: random.Random, archive: list[dict]) -> list[dict]:
    models = {
        "linear_v1": (archive[:100], rng.random),
        "007": (
            archive,
            lambda: rng.choice([0.0, -0.0, 0.25, 0.5, 1.0, 7.0, math.nan, None]),
        ),
        "a/b=c é": (archive[90:], lambda: 0.9 + rng.random() * 1e-12),
        "": ([record for record in archive if record[LABEL] is not True], lambda: 0.0),
        "only_true": (
            [record for record in archive[100:] if record[LABEL]],
            rng.random,
        ),
    }
    entries = [
        {
            "model_name": name,
            ID: record[ID],
            "score": sample_score(),
            "scored_at": _random_timestamp(rng),
        }
        | {"split_name": rng.choice(["fit", "validation"])}
        for name, (passengers, sample_score) in models.items()
        for record in [*passengers, *passengers[::2], {ID: "stranger"}]
    ]
    return _add_duplicates(
        rng, [entry | {"score_id": i} for i, entry in enumerate(entries)]
    )
