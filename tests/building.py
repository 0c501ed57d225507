"""Builders for the small synthetic input tables used in tests."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge.sources.schemas import TABLES


def _make_event(user_id, time, fields: dict) -> dict:
    timestamps = {"time": time, "loaded_at": fields.pop("loaded_at", time)}
    parsed = {
        name: datetime.fromisoformat(value) if isinstance(value, str) else value
        for name, value in timestamps.items()
    }
    return {"user_id": user_id, "gender": 0, "age": 30, "os": "iOS"} | parsed | fields


def view(user_id, time="2023-01-14 12:00", **fields) -> dict:
    return _make_event(
        user_id, time, {"post_id": 1, "action": "view", "exp_group": 1} | fields
    )


def like(user_id, time="2023-01-14 12:00", **fields) -> dict:
    return view(user_id, time, action="like", **fields)


def make_message(user_id, receiver_id, time="2023-01-14 12:00", **fields) -> dict:
    return _make_event(user_id, time, {"receiver_id": receiver_id} | fields)


def make_experiment(
    experiment_id, start_date, end_date, control_group, treatment_group
) -> dict:
    return {
        "experiment_id": experiment_id,
        "start_date": date.fromisoformat(start_date),
        "end_date": date.fromisoformat(end_date),
        "control_group": control_group,
        "treatment_group": treatment_group,
    }


def append_rows(folder: Path, **tables: list[dict]) -> str:
    """Append one file to each given table in ``folder``, and create any other missing table empty."""
    for name, schema in TABLES.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_count = len(list(table_dir.iterdir()))
        if name in tables or not file_count:
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_dir / f"part-{file_count}.parquet")
    return str(folder)


# Synthetic field values for building malformed and edge-case export lines.
_VALID_FIELDS = ["1", "2", "view", "2023-01-02 03:04:05", "0", "30", "iOS", "1"]
_EDGE_CASE_NUMBERS = [
    *(
        "\\N",
        "",
        " 1",
        "1 ",
        "+1",
        "-0",
        "-",
        "1.0",
        "1e3",
        "0x1",
        "1\n",
        "١",
        "0" * 30 + "7",
    ),
    *map(str, (2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1, 2**63, -(2**63))),
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        "\\N",
        "",
        "2023-01-02",
        "2023-1-2 03:04:05",
        "2023-01-02T03:04:05",
        "2023-01-02 03:04:05\n",
    ),
    *(
        "2023-02-29 00:00:00",
        "2024-02-29 00:00:00",
        "2023-01-02 24:00:00",
        "2023-01-02 23:59:60",
    ),
    *(
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ),
    *("2023-03-12 02:30:00", "2023-13-01 00:00:00", "2023-01-02 03:04:05.5"),
]
_EDGE_CASE_TEXTS = ["\\N", "", '"view"', "\\n", " \\N"]


def make_edge_case_export() -> list[dict]:
    lines = [
        None,
        "",
        "\t" * 7,
        "\t".join(_VALID_FIELDS[:-1]),
        "\t".join([*_VALID_FIELDS, ""]),
    ]
    values_by_field = {
        0: _EDGE_CASE_NUMBERS,
        2: _EDGE_CASE_TEXTS,
        3: _EDGE_CASE_TIMESTAMPS,
        6: _EDGE_CASE_TEXTS,
        7: _EDGE_CASE_NUMBERS,
    }
    for index, values in values_by_field.items():
        for value in values:
            lines.append(
                "\t".join([*_VALID_FIELDS[:index], value, *_VALID_FIELDS[index + 1 :]])
            )
    return [
        {"line_id": line_id, "file_name": f"dump-{line_id % 2}.tsv", "raw_line": line}
        for line_id, line in enumerate(lines + lines[-3:])
    ]


def make_edge_case_events(seed: int = 0) -> tuple[list[dict], list[dict]]:
    """Generate feed and message events with nulls, ties, day boundaries, gaps and duplicates."""
    choice = random.Random(seed).choice
    user_ids = [None, 0, -1, 2**63 - 1, -(2**63), *range(1, 25), *[7] * 12]
    days = [datetime(2022, 12, 17) + timedelta(day) for day in range(31) if day != 3]
    days += [
        datetime(1969, 12, 31),
        datetime(2023, 3, 12),
        *[datetime(2023, 1, 14)] * 3,
    ]
    minutes = [0, 1, 30, 60, 61, 150, 660, 1380, 1409, 1410, 1439]
    delay_hours = [0, 0, 0, 0, -0.001, 1, 11, 35, 35.001, 120, 800]

    def make_random_fields() -> dict:
        time = choice(days) + timedelta(
            minutes=choice(minutes), microseconds=choice([0, 0, 0, 1])
        )
        return {
            "time": time,
            "loaded_at": time + timedelta(hours=choice(delay_hours)),
            "gender": choice([1] * 12 + [0, 0, 2, None]),
            "age": choice([30] * 24 + [None, -1, 19, 20, 59, 60, 65, 66]),
            "os": choice(
                ["iOS"] * 20 + [None, None, "", "iOS ", "\uff41", "\U0001f4f1"]
            ),
        }

    feed = [
        view(
            choice(user_ids),
            post_id=choice([None, 1, 1, 1, 1, 2, 2, *range(3, 14)]),
            action=choice(["view"] * 6 + ["like"] * 3 + [None, "Like", "view "]),
            exp_group=choice([None, 0, 1, 1, 2, 2, 3, 4]),
            **make_random_fields(),
        )
        for _ in range(4000)
    ]
    # Group 5 has no views, group 6 one user, and in groups 8 and 9 every user has the same CTR.
    feed += [like(user_id, "2023-01-02", exp_group=5) for user_id in (1, 2, 2)]
    feed += [view(1, "2023-01-02", exp_group=6)]
    for group in (8, 9):
        for user_id in range(100, 107):
            feed += [view(user_id, "2023-01-02", exp_group=group)] * 10
            feed += [like(user_id, "2023-01-02", exp_group=group)] * (group - 7)
    messages = [
        make_message(
            choice([*user_ids, 40, 41, 100]),
            choice([*user_ids, 40, 50, 51]),
            **make_random_fields(),
        )
        for _ in range(700)
    ]
    messages += [
        make_message(60, 61),
        make_message(61, 60),
        make_message(None, 62),
        make_message(None, None),
    ]
    redelivered = [row | {"loaded_at": datetime(2023, 1, 16)} for row in feed[:60]]
    return feed + feed[30:120] + redelivered, messages + messages[:40]


def make_edge_case_experiments() -> list[dict]:
    """Build experiments with identical, empty or degenerate groups and reversed or open-ended dates."""
    week = ("2023-01-01", "2023-01-07")
    group_pairs = [
        (1, 2),
        (2, 1),
        (1, 1),
        (5, 1),
        (1, 5),
        (6, 1),
        (8, 9),
        (7, 1),
        (-1, 7),
    ]
    return [
        make_experiment(experiment_id, *week, *pair)
        for experiment_id, pair in enumerate(group_pairs)
    ] + [
        make_experiment(-1, "2023-01-07", "2021-01-01", 1, 2),
        make_experiment(20, "2022-12-30", "9999-12-31", 4, 3),
        make_experiment(21, "2023-01-11", "2023-01-11", 2, 0),
    ]


def odd_tables(folder: Path, seed: int = 0) -> str:
    feed, messages = make_edge_case_events(seed)
    runs = [
        {
            "run_id": 10 * day + attempt,
            "run_date": date(2022, 12, 19) + timedelta(day),
            "attempt": attempt,
            "started_at": datetime(2022, 12, 19, 11)
            + timedelta(day + 3 * (attempt - 1)),
            "outcome": ["success", "failed", None, "success", "Success"][
                (day + day * attempt) % 5
            ],
        }
        for day in range(29)
        for attempt in (1, 2)
    ]
    return append_rows(
        folder,
        feed_actions=feed,
        message_actions=messages,
        experiments=make_edge_case_experiments(),
        etl_runs=runs,
        feed_export=make_edge_case_export(),
    )
