import hashlib
import hmac
import math
import random
import re
import uuid
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.functions import ids, numbers, privacy, strict_json, times
from tests.support import make_df, collect_rows


def evaluate(spark, column_fn, data_type, values):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    results = collect_rows(
        df.select("place", column_fn(F.col("value")).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def assert_maps(spark, column_fn, data_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, data_type, expected))) == expected
    )


def test_timestamps_are_parsed_strictly(spark):
    ten_am_utc = datetime(2024, 2, 29, 10, tzinfo=UTC)
    valid_cases = {
        "2024-02-29T10:00:00": ten_am_utc,
        "  2024-02-29 10:00:00Z ": ten_am_utc,
        "2024-02-29T15:30:00+05:30": ten_am_utc,
        "2024-02-28T16:00:00-18:00": ten_am_utc,
        "2024-02-29T10:00:00.5": ten_am_utc.replace(microsecond=500_000),
        "2024-02-29T10:00:00.000001-00:00": ten_am_utc.replace(microsecond=1),
        "0001-01-01T00:00:00": datetime(1, 1, 1, tzinfo=UTC),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "now",
            "2024-02-29",
            "10:00:00",
            "2024-02-29T10:00",
            "2024-2-29T10:00:00",
        ),
        *("2023-02-29T10:00:00", "0000-01-01T00:00:00", "2024-13-01T00:00:00"),
        *("2024-02-29T24:00:00", "2024-02-29T23:59:60", "2024-02-29t10:00:00"),
        *(
            "2024-02-29  10:00:00",
            "2024-02-29T10:00:00.",
            "2024-02-29T10:00:00.1234567",
        ),
        *(
            "2024-02-29T10:00:00+18:01",
            "2024-02-29T10:00:00+0100",
            "2024-02-29T10:00:00 UTC",
        ),
        *("2024-02-29T10:00:00\n", "\t2024-02-29T10:00:00", "２０２４-02-29T10:00:00"),
    ]
    assert_maps(
        spark,
        times.parse_instant,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_utc_date_and_hour_handle_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, tzinfo=UTC),
    ]
    expected_dates = [date(2024, 1, 1), date(1969, 12, 31)]
    assert evaluate(spark, times.utc_date, "timestamp", timestamps) == expected_dates
    assert evaluate(spark, times.utc_hour, "timestamp", timestamps) == [0, 23]


def test_is_finite_rejects_infinity_and_nan(spark):
    values = [0.0, -1e308, math.inf, -math.inf, math.nan, None]
    expected = [True, True, False, False, False, None]
    assert evaluate(spark, numbers.is_finite, "double", values) == expected


def test_round_half_up_rounds_near_ties_away_from_zero(spark):
    expected = {
        2.675: 2.68,
        1.0049999999999: 1.01,
        -1.0049999999999: -1.01,
        1.00499: 1.0,
        0.0: 0.0,
    }
    assert_maps(
        spark, lambda value: numbers.round_half_up(value, 2), "double", expected
    )


def test_doubles_use_shortest_round_trip_representation(spark):
    expected = {
        12.0: "12.0",
        -0.25: "-0.25",
        0.001: "0.001",
        5e-4: "5.0E-4",
        1.25e7: "1.25E7",
        2e23: "2.0E23",
        -2.82879384806159e17: "-2.82879384806159E17",
        2.0**-62: "2.168404344971009E-19",
    }
    assert_maps(spark, numbers.shortest_text, "double", expected)

    rng = random.Random(1)
    values = [
        float(f"{rng.uniform(-9, 9):.14f}e{rng.randint(-30, 30)}") for _ in range(5000)
    ]
    texts = evaluate(spark, numbers.shortest_text, "double", values)
    assert [Decimal(text) for text in texts] == [
        Decimal(repr(value)) for value in values
    ]


def test_deterministic_uuid_matches_uuid5(spark):
    names = [*map(str, range(40)), "", "é/確"]
    expected = {name: str(uuid.uuid5(ids.NAMESPACE, f"case/{name}")) for name in names}
    assert_maps(
        spark, lambda name: ids.deterministic_uuid("case", name), "string", expected
    )


# These salts are dummy test values.
@pytest.mark.parametrize("salt", ["pepper", "long é " * 20])
def test_hmac_token_matches_stdlib_hmac(spark, salt):
    expected = {
        value: hmac.new(salt.encode(), value.encode(), hashlib.sha256).hexdigest()
        for value in ("cust-1", "CUST-1", "cust-1 ", "確")
    }
    expected |= {"": None, None: None}
    assert_maps(
        spark, lambda value: privacy.hmac_token(value, salt), "string", expected
    )


def test_hmac_token_rejects_empty_salt(spark):
    with pytest.raises(ValueError, match="salt"):
        privacy.hmac_token(F.lit("cust-1"), "")


def test_card_number_masking_matches_python_reference(spark):
    # The digits are randomly generated; none of these is a real card number.
    rng = random.Random(2)
    alphabet = "0123456789" * 3 + "  --x\n٣"
    text_arrays = [
        ["".join(rng.choices(alphabet, k=60)) for _ in range(n % 3)] for n in range(600)
    ]
    number_pattern = re.compile(r"[0-9](?:[ -]?[0-9])*")

    def mask_match(match):
        return "$[x]" if 13 <= sum(map(str.isdigit, match[0])) <= 19 else match[0]

    def mask_column(column):
        return privacy.mask_card_numbers(column, "$[x]")

    expected = [
        [number_pattern.sub(mask_match, text) for text in texts]
        for texts in text_arrays
    ]
    expected_counts = ["".join(texts).count("$[x]") for texts in expected]
    assert sum(expected_counts) > 100
    assert evaluate(spark, mask_column, "array<string>", text_arrays) == expected
    assert evaluate(spark, mask_column, "array<string>", expected) == expected
    assert (
        evaluate(spark, privacy.count_card_numbers, "array<string>", text_arrays)
        == expected_counts
    )


def test_strict_json_accepts_only_a_single_valid_object(spark):
    valid_inputs = [
        "{}",
        ' \n{"a": 1}\t\r',
        '{"b": {"c": 1, "c": 2}}',
        '{"end": 1, "a": "\\"\\\\"}',
    ]
    # Synthetic inputs that are deliberately malformed or are not JSON objects.
    invalid_inputs = [
        *(
            None,
            "",
            " ",
            "null",
            "1",
            '"a"',
            "[]",
            '[{"a": 1}]',
            '{"a": 1',
            '{"a": 1,}',
        ),
        *(
            '{"a": 1} more',
            "{}{}",
            "{},{}",
            "{}]",
            '{},{"end":true}]',
            "{'a': 1}",
            "{a: 1}",
        ),
        *(
            '{"b": NaN}',
            '{"b": 01}',
            '{"b": "\t"}',
            '{"b": "\\q"}',
            "{} // note",
            "﻿{}",
        ),
    ]
    expected = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)

    def is_object(text):
        return strict_json.is_object(strict_json.parse(text, ["a"]))

    assert_maps(spark, is_object, "string", expected)
