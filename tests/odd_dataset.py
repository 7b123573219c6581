"""A small edge-case dataset with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the corrupt files and the malicious requests.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from platelake import schemas
from platelake.dictionary import TABLES
from platelake.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, record
from tests.builders import box

PLATE_TEXTS = [
    *["QX417QA"] * 8,
    *[
        "QX417Q",
        "QX417QAB",
        "OX417QA",
        "OX417OA",
        "qx417qa",
        "QX-417-QA",
        "QX417QA ",
        "XQ417QA",
    ],
    *[
        "A",
        "B",
        "AB",
        "ABC",
        "ABXDE",
        "ABYDE",
        "ABDE",
        "НК0842Ф",
        "НК0842О",
        "A😀B",
        "Z" * 300,
    ],
    *["", " ", None],
]
LABELS = ["white", "white", "White", "white ", "blå", "", None]
MAKES = ["velmora", "velmora", "oshiven", "o'drannel", None]
YEARS = ["2014-2018", "", None]
COUNTRIES = ["Valdrenia", "Valdrenia", "Côte d'Ambrel", 'say "hi"\\\n', None]
CONFIDENCES = [0.0, 5.0, 60.5, 74.99, 74.99, 75.0, 95.0, 100.0, 100.5, -1.0, None]
INVALID_TIMESTAMPS = [
    *[None, "", " ", "unsynced", "2024-11-31 10:00:00", "0000-00-00 00:00:00"],
    *[
        "02/12/2024 08:00:00",
        "31/11/2024 08:00:00",
        "1733126400",
        "1733126400123",
        "17331264001",
    ],
]
# Each timestamp is near the end of a month, a load or a retention period.
BASE_TIMESTAMPS = [datetime(2024, 12, 1), datetime(2024, 12, 13), datetime(2025, 1, 1)]
# Seconds between frames, at and just above the track, spelling, visit, stay and hop gap thresholds.
STEPS = [0, 0, 0.2, 0.2, 0.5, 1, 1, 1.000001, 2, 2.000001]
LONG_STEPS = [300, 300.000001, 1_800, 1_800.000001, 3_600, 3_600.000001]
DELAYS = [
    0,
    5,
    5,
    5,
    5,
    30.5,
    -0.5,
    -3_600,
    -3_601,
    3_601,
    7_000,
    86_400,
    86_401,
    19 * 86_400,
]

CAMERAS = [
    ("cam-1", "north", 0.0, 0.0),
    ("cam-2", "north", 3.0, 4.0),
    ("cam-3", "south", 60.0, 80.0),
    ("cam-4", None, 9.0, None),
    ("cam-silent", "east", 1.0, 1.0),
]
SOURCES = ["cam-1", "cam-1", "cam-1", "cam-2", "cam-3", "cam-4", "cam-unlisted"]

EDGE_CASE_CONTENTS = [
    *[
        None,
        "",
        "heartbeat 12",
        "null",
        "[]",
        "{}",
        '[{"frame_id": 1}]',
        '{"frame_id": 1',
    ],
    *[
        '{"frame_id": 1} tail',
        '{"frame_id": 1}{"frame_id": 2}',
        '{"frame_id": 1},{"frame_id": 2}',
    ],
    *["{'frame_id': 1}", '{"frame_id": "1"}', '{"frame_id": 1.5}', '{"Frame_ID": "x"}'],
    *[
        '{"timestamp": 1733126400}',
        '{"timestamp": 1.5}',
        '{"timestamp": true}',
        '{"plates": "x"}',
    ],
    *[
        '{"plates": {}}',
        '{"plates": [1]}',
        '{"plates": [null, {}]}',
        ' {"plates": null}\n',
    ],
    '{"plates": [{"t\\u0065xt": 12, "lane": 1.0, "car": {"speed": 3}}], "duration": "4"}',
    '{"plates": [{"text": {"a": 1}}]}',
    '{"plates": [{"warpedBox": ["1"]}]}',
    '{"plates": [{"car": {"makeModelYear": [{"year": 2018}, {"year": 2018.0}]}}]}',
    '{"plates": [{"lane": 9223372036854775807, "car": {"speed": "n/a"}}], "x": [[{"y": [1e2]}]]}',
]
MALFORMED_REQUESTS = [
    None,
    "",
    "[]",
    '{"table_name": "plate"',
    '{"table_name": "plate"} tail',
    "{}",
]
FILTERS = [
    *[{"plateText": text} for text in PLATE_TEXTS],
    *[{"Name": label} for label in LABELS],
    *[
        {"frame_id": value}
        for value in (1, 1.0, 1.5, "1", True, [1], {"above": 0}, 2**63)
    ],
    *[{"Confidence": value} for value in (100, 60.5, 0, "75")],
    *[
        {"createDateTime": time}
        for time in ("2024-11-15 00:00:00", "2024-11-15T02:00:00+02:00")
    ],
    *[
        {"createDateTime": "last week"},
        {"name": "white", "NAME": "white"},
        {"owner": "x"},
    ],
    *[
        {"Name": "white", "name": "blå"},
        {"Name": "x' OR '1'='1"},
        {"1=1 OR frame_id": 0},
    ],
    *[
        {"name": "white", "frame_id": 2},
        {"PLATETEXT": "QX417QA"},
        {},
        {},
        None,
        ["frame_id"],
    ],
]

_EVOLVED_PLATE_SCHEMA = record(
    lane=INT,
    text=TEXT,
    warpedBox=ArrayType(LONG),
    country=ArrayType(record(name=TEXT, code=TEXT)),
    car=record(speed=DOUBLE, makeModelYear=ArrayType(record(year=INT, make=TEXT))),
)
EVOLVED_FRAME_SCHEMA = record(
    frame_id=LONG,
    timestamp=LONG,
    plates=ArrayType(_EVOLVED_PLATE_SCHEMA),
    source=TEXT,
    received_at=TIMESTAMP,
)


class _RowGenerator:
    """Generates seeded random rows for each table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, value: object, *alternatives: object) -> object:
        return value if self.random.random() < 0.9 else self.pick([None, *alternatives])

    def candidates(self, **choices: list) -> list | None:
        def make_candidate() -> dict:
            fields = {**choices, "confidence": CONFIDENCES}
            return {name: self.pick(values) for name, values in fields.items()}

        return self.mostly(
            [self.mostly(make_candidate()) for _ in range(self.pick([1, 1, 3]))], []
        )

    def box(self) -> list | None:
        left = self.pick([-32, 0, 0, 1, 2.5, 21, 22, 32, 43, 500])
        top = self.pick([0, 0, 1, 16])
        width = self.pick([63, 64, 64, 66, 127, 128, 129])
        height = self.pick([32, 64, 64, 65])
        corners = box(left, top, left + width, top + height)
        return self.mostly(
            corners, corners[:5], corners[::-1], [0] * 8, [None, *corners[1:]]
        )

    def plate(self) -> dict | None:
        car = {
            "confidence": self.pick(CONFIDENCES),
            "warpedBox": self.box(),
            "bodyStyle": self.candidates(name=LABELS),
            "color": self.candidates(name=LABELS),
            "makeModelYear": self.candidates(make=MAKES, model=LABELS, year=YEARS),
        }
        return self.mostly(
            {
                "text": self.pick(PLATE_TEXTS),
                "warpedBox": self.box(),
                "confidences": self.mostly(
                    self.random.choices(CONFIDENCES, k=3), [], [80.0]
                ),
                "country": self.candidates(
                    code=["XV", "xv", None], name=COUNTRIES, state=LABELS
                ),
                "car": self.mostly(car, {}),
            }
        )

    def spell(self, time: datetime) -> str | None:
        with_offset = (time + timedelta(hours=2)).isoformat() + "+02:00"
        variants = [str(time), f" {time} ", time.isoformat() + "Z", with_offset]
        return self.mostly(
            self.pick(variants), *INVALID_TIMESTAMPS, "2023-12-12 23:59:59"
        )

    def frames(self, frames_per_base_time: int) -> list[dict]:
        rows = []
        for base_time in BASE_TIMESTAMPS:
            time = base_time - timedelta(seconds=10)
            for _ in range(frames_per_base_time):
                time += timedelta(
                    seconds=self.mostly(self.pick(STEPS), *LONG_STEPS) or 0
                )
                plates = [self.plate() for _ in range(self.pick([1, 1, 1, 2, 6]))]
                row = {
                    "frame_id": self.pick([0, 1, 2, None]),
                    "timestamp": self.spell(time),
                    "plates": self.mostly(plates, []),
                    "source": self.pick(SOURCES),
                }
                for delay in self.random.choices(DELAYS, k=self.pick([1, 1, 1, 2])):
                    rows.append({**row, "received_at": time + timedelta(seconds=delay)})
        self.random.shuffle(rows)
        return rows

    def newer_frames(self) -> list[dict]:
        car = {"speed": 41.5, "makeModelYear": [{"year": 2018, "make": "velmora"}]}
        plates = [{"lane": 2, "text": "AB", "warpedBox": [3, 4], "car": car}, None, {}]
        return [
            {
                "timestamp": millis,
                "plates": plates,
                "source": "cam-9",
                "received_at": BASE_TIMESTAMPS[0],
            }
            for millis in (1_734_307_200_123, 0, -1, None, 2**62, 253_402_300_800_000)
        ]

    def files(self) -> list[tuple]:
        logs = [
            {name: row[name] for name in schemas.LOG_DOCUMENT.names}
            for row in self.frames(12)
        ]
        contents = [
            json.dumps(log, indent=self.pick([None, 2])) for log in logs
        ] + EDGE_CASE_CONTENTS
        names = [f"log{i}.json" for i in range(len(contents))]
        for name in (
            "result.json",
            "result.json",
            "result.json",
            "a.JSON",
            "b.json.tmp",
            ".json",
        ):
            names += [name, name]
            contents += [self.pick(contents), None]
        return [
            (
                f"/spool/{i}/{name}",
                self.pick(SOURCES),
                self.pick(BASE_TIMESTAMPS),
                content,
            )
            for i, (name, content) in enumerate(zip(names, contents))
        ]

    def lake_rows(self, schema: StructType) -> list[tuple]:
        day = datetime(2024, 11, 15)
        by_type = {
            LONG: [0, 1, 2, None],
            DOUBLE: CONFIDENCES,
            TEXT: LABELS,
            TIMESTAMP: [
                day,
                day,
                day - timedelta(seconds=0.25),
                self.pick(BASE_TIMESTAMPS),
                None,
            ],
        }
        by_name = {
            "plateText": PLATE_TEXTS + MAKES,
            "make": MAKES if "model" in schema.names else MAKES + ["QX417QA"],
            "country": COUNTRIES,
            "countryName": COUNTRIES,
        }
        choices = [
            by_name.get(field.name, by_type[field.dataType]) for field in schema[1:]
        ]
        ids = self.random.sample(range(-50, 10**12), 60)
        rows = [(row_id, *map(self.pick, choices)) for row_id in ids]
        return rows + self.random.choices(rows, k=8)

    def requests(self) -> list[tuple]:
        bodies = list(MALFORMED_REQUESTS)
        for filters in FILTERS * 2:
            name = "plate" if "platetext" in str(filters).lower() else "color"
            body = {
                "table_name": self.mostly(name, "car", "Color", 7),
                "filters": filters,
            }
            limit = self.mostly(
                self.pick([0, 1, 3, 5_000, 2**63]), -1, 2.0, "5; DROP TABLE plate"
            )
            bodies.append(json.dumps(self.pick([body, {**body, "limit": limit}])))
        bodies += [json.dumps({"table_name": name, "limit": 7}) for name in TABLES]
        rows = [(i, self.pick(BASE_TIMESTAMPS), body) for i, body in enumerate(bodies)]
        return rows + rows[5:15]


def write_edge_case_dataset(
    output_dir: Path, seed: int = 1, empty: bool = False
) -> str:
    """Write each table to `output_dir` as Parquet, with no rows if `empty` is set."""
    gen = _RowGenerator(seed)
    reviews = [
        (
            i,
            "cam-1",
            0,
            None,
            gen.plate(),
            gen.pick(PLATE_TEXTS),
            gen.pick(LABELS),
            reviewed_at,
        )
        for i, reviewed_at in enumerate(BASE_TIMESTAMPS * 20)
    ]
    plates_to_erase = ["qx-417 qa", None, "", " - ", "%", "x' OR '1'='1"]
    erasures = [(i, text, BASE_TIMESTAMPS[0]) for i, text in enumerate(plates_to_erase)]
    tables = {
        "frame_logs": (schemas.FRAME, gen.frames(120)),
        "frame_logs_v2": (EVOLVED_FRAME_SCHEMA, gen.newer_frames()),
        "log_files": (schemas.LOG_FILE, gen.files()),
        "cameras": (schemas.CAMERA, CAMERAS),
        "lookup_requests": (schemas.LOOKUP_REQUEST, gen.requests()),
        "plate_reviews": (schemas.PLATE_REVIEW, reviews),
        "erasure_requests": (schemas.ERASURE_REQUEST, erasures * 2),
    }
    for table in TABLES.values():
        id_column = "plateWarpedBox_id" if table.name == "plate" else table.id_column
        schema = record(record(**{id_column: LONG}), table.schema[1:])
        tables[table.export_name] = schema, gen.lake_rows(schema)

    for name, (schema, rows) in tables.items():
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        arrow_table = pa.Table.from_pylist(
            [] if empty else records, to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
