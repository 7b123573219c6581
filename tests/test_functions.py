import json
import random
import struct
from datetime import date, datetime, timezone

import numpy as np
import pytest

from platelake.functions import times
from platelake.functions.detection import ATTRIBUTES, attribute
from platelake.functions.documents import json_record, parse_document
from platelake.functions.numbers import decimal_text
from platelake.functions.text import name_matches, normalize_plate
from platelake.schemas import LOG_DOCUMENT, PLATE, record
from tests.builders import plate, table
from tests.comparison import assert_rows, rows

ISO_TIMES = {
    "2024-11-03 01:30:00": datetime(2024, 11, 3, 1, 30),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    " 2024-12-01T00:00:00.000001Z ": datetime(2024, 12, 1, 0, 0, 0, 1),
    "2024-12-01T01:00:00+02:00": datetime(2024, 11, 30, 23),
    "2024-02-29 23:59:59.5-00:30": datetime(2024, 3, 1, 0, 29, 59, 500_000),
}
INVALID_ISO_TIMES = [
    "",
    "now",
    "2024-11-31 10:00:00",
    "2023-02-29 10:00:00",
    "2024-12-01 24:00:00",
    "0000-01-01 00:00:00",
    "2024-12-01 10:00:00\n",
    "01/12/2024 10:00:00",
    "1733047200",
]


def evaluate(spark, sql_type, values, expression):
    """Evaluate `expression` on a `value` column and return a dict of input to result."""
    df = table(spark, f"value {sql_type}", [(value,) for value in values])
    return dict(rows(df.select("value", expression.alias("result"))))


def test_iso_timestamps_are_parsed_as_utc(spark):
    actual = evaluate(
        spark,
        "string",
        [*ISO_TIMES, *INVALID_ISO_TIMES],
        times.parse_event_time("value"),
    )
    assert actual == {**ISO_TIMES, **dict.fromkeys(INVALID_ISO_TIMES)}


def test_scalar_timestamp_parser_matches_column_parser():
    for text, expected in ISO_TIMES.items():
        assert times.event_time_value(text) == expected.replace(tzinfo=timezone.utc)
    for text in INVALID_ISO_TIMES:
        with pytest.raises(ValueError):
            times.event_time_value(text)


@pytest.mark.parametrize(
    "form, readable, unreadable",
    [
        ("epoch_seconds", "1733047200", "1733047200000"),
        ("epoch_millis", "1733047200000", "1733047200"),
        ("day_first", "01/12/2024 10:00:00", "31/11/2024 10:00:00"),
        ("dd.MM.yyyy HH:mm", "01.12.2024 10:00", "noon"),
    ],
)
def test_parses_non_iso_timestamp_formats(spark, form, readable, unreadable):
    actual = evaluate(
        spark, "string", [readable, unreadable], times.parse_event_time("value", form)
    )
    assert actual == {readable: datetime(2024, 12, 1, 10), unreadable: None}


def test_periods_use_utc_before_and_after_epoch(spark):
    late = datetime(2025, 1, 5, 23, 59, 59, 120_000)
    early = datetime(1969, 12, 31, 23, 30)
    funcs = [times.utc_hour, times.utc_day, times.utc_week, times.utc_text]
    assert_rows(
        table(spark, "t timestamp", [(late,), (early,)]).select(
            *[func("t") for func in funcs]
        ),
        [
            (
                datetime(2025, 1, 5, 23),
                late.date(),
                date(2024, 12, 30),
                "2025-01-05 23:59:59.12",
            ),
            (
                datetime(1969, 12, 31, 23),
                early.date(),
                date(1969, 12, 29),
                "1969-12-31 23:30:00",
            ),
        ],
    )


def test_attribute_uses_first_candidate_regardless_of_confidence(spark):
    df = table(spark, record(plate=PLATE), [(plate(),)])
    result_df = df.select(attribute("body_style"), attribute("body_style_confidence"))
    assert_rows(result_df, [("suv", 40.0)])


def test_missing_detection_attributes_are_null(spark):
    empty_plate = {
        "warpedBox": [],
        "confidences": [],
        "country": [None],
        "car": {"color": []},
    }
    df = table(spark, record(plate=PLATE), [(None,), ({},), (empty_plate,)])
    names = [name for name in ATTRIBUTES if name != "has_car"]
    assert_rows(df.select(*map(attribute, names)), [(None,) * len(names)] * 3)
    assert_rows(df.select(attribute("has_car")), [(False,), (False,), (True,)])


def test_parse_document_requires_single_json_object_matching_schema(spark):
    # These payloads are synthetic, and most are deliberately corrupt.
    valid = [
        "{}",
        ' {\n"frame_id": 1, "extra": [{"a": 1, "a": 2}]}\n',
        '{"damaged": "x", "values": 1, "timestamp": 123456789012345678901234}',
        '{"plates": [null, {"warpedBox": [1, 2.5, null], "text": null}]}',
        '{"frame_id": 1, "_checksum": "ab12"}',
        '{"plates": [{"text": N, "car": {"confidence": N}}]}'.replace("N", "9" * 40),
    ]
    corrupt = [
        *[
            None,
            "",
            " ",
            "null",
            "1",
            "[{}]",
            "{",
            "{} x",
            "{}{}",
            "{},{}",
            "{}]}",
            "{'a': 1}",
        ],
        *[
            '{"a": NaN}',
            '{"a": 1,}',
            '{"frame_id": "1"}',
            '{"frame_id": 9223372036854775808}',
        ],
        *[
            '{"timestamp": 1.0}',
            '{"timestamp": false}',
            '{"plates": [{"text": ["a"]}]}',
        ],
        '{"plates": [{"confidences": ["NaN"]}]}',
        '{"plates": [{"text": 10000000000000000000.0}]}',
        '{"plates": [{"car": {"color": [{"name": "red"}, {"name": {}}]}}]}',
    ]
    is_valid = parse_document("value", LOG_DOCUMENT).isNotNull()
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(corrupt, False)}
    assert evaluate(spark, "string", valid + corrupt, is_valid) == expected


def test_decimal_text_is_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(200)]
    numbers = [
        97.0,
        0.1 + 0.2,
        0.001,
        -0.00025,
        1e7,
        12_345_678.9,
        2e23,
        2.82879384806159e17,
        0.0,
    ]
    numbers += [number for number in random_doubles if np.isfinite(number)]
    expected = {
        number: np.format_float_positional(number, trim="0") for number in numbers
    }
    assert evaluate(spark, "double", numbers, decimal_text("value")) == expected


def test_json_record_serializes_values_as_strings_and_preserves_nulls(spark):
    row = (1, 'é "x"\\\n', None, datetime(2024, 12, 1, 0, 0, 0, 500_000))
    df = table(spark, "id long, Name string, score double, at timestamp", [row])
    expected = {"id": "1", "Name": row[1], "score": None, "at": "2024-12-01 00:00:00.5"}
    expected_json = json.dumps(expected, ensure_ascii=False, separators=(",", ":"))
    assert_rows(df.select(json_record(df.schema)), [(expected_json,)])


def test_normalize_plate_handles_unicode(spark):
    expected = {" ab-12 c": "AB12C", "нк-08": "НК08", " - ": None, None: None}
    assert evaluate(spark, "string", expected, normalize_plate("value")) == expected


def test_glob_patterns_match_full_file_names(spark):
    expected = {"/a/log_1.json": True, "/a/log_x.json": False, "/log_1/b.json": False}
    expected |= {"log_1.JSON": False, "log_1.json.tmp": False, "log_1.json\n": False}
    assert (
        evaluate(spark, "string", expected, name_matches("value", "log_[0-9]*.json"))
        == expected
    )
