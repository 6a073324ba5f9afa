"""Fuzz tests comparing the strict parsers with pure Python references on corrupted synthetic text."""

import json
import random
import re
from datetime import UTC, datetime

from riskloom import schemas, vocabulary
from riskloom.operators import audit, deliveries
from riskloom.operators.prompts import with_verdicts
from tests.support import make_df, collect_rows

VALUES = [
    *(
        "null",
        "true",
        "0",
        "1",
        "0.5",
        "-1",
        "2e-1",
        "[]",
        "{}",
        '["a", "~b"]',
        '["a", 1]',
        "[[]]",
    ),
    *('""', '"~"', '"true"', '"0.5"', '"[]"', '"flag"', '"BLOCK"', '"pass"', '"live"'),
    *('"\\u0066lag"', '"\\u007e1"', '["\\"", "\\\\"]', '{"a": ["b"]}'),
    *(
        '"a\\"b\\\\"',
        '"é\\n😀"',
        '{"decision": "flag", "decision": 2}',
        '"2024-01-01 00:00:00Z"',
    ),
]
CORRUPTION_TOKENS = [
    '"',
    "\\",
    ",",
    ":",
    "{",
    "}",
    "[",
    "]",
    " ",
    "\n",
    "'",
    "~",
    "0",
    "x",
    '""',
    "},{",
]


def corrupt_text(rng, text):
    if rng.random() < 0.6:
        return text
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *CORRUPTION_TOKENS])
        + text[position + rng.choice([0, 1, 999]) :]
    )


def make_fuzzed_json(rng, pairs, field_names):
    pairs = pairs + [
        (rng.choice(field_names), rng.choice(VALUES)) for _ in range(rng.randrange(4))
    ]
    return corrupt_text(
        rng, "{" + ", ".join(f'"{name}": {value}' for name, value in pairs) + "}"
    )


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_number(value):
    return type(value) in (int, float)


def test_llm_response_parser_matches_reference(spark):
    rng = random.Random(8)
    texts = [
        make_fuzzed_json(rng, [], ["decision", "confidence", "reasoning", "x"])
        for _ in range(6000)
    ]
    rows = collect_rows(with_verdicts(make_df(spark, "response string", zip(texts))))
    for row in rows:
        response = parse_json_object(row["response"])
        fields = {"decision": "", "confidence": 0} | (response or {})
        confidence = fields["confidence"]
        is_numeric = is_number(confidence) or re.fullmatch(
            r"-?(\d+\.?\d*|\.\d+)", str(confidence)
        )
        is_parseable = (
            response is not None
            and isinstance(fields["decision"], str)
            and bool(is_numeric)
        )
        assert row["parsed"] == is_parseable, row
        if is_parseable:
            decision = fields["decision"].lower()
            reasoning = fields.get("reasoning")
            assert row["decision"] == (
                decision if decision in vocabulary.DECISIONS else "escalate"
            )
            assert row["confidence"] == float(confidence)
            has_reasoning = isinstance(reasoning, str)
            assert row["reasoning"] == (
                reasoning if has_reasoning else "No reasoning provided"
            )
    assert 1000 < sum(row["parsed"] for row in rows) < 5000


def read_instant(value):
    match = re.fullmatch(
        r" *(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)Z? *", str(value)
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=UTC)
    except ValueError:
        return None


def parse_event(line):
    """Return the validated fields of an audit line, or None if the line is invalid."""
    event = {
        name: value
        for name, value in (parse_json_object(line) or {}).items()
        if value is not None
    }
    required = (
        "event_id",
        "trace_id",
        "transaction_id",
        "agent_name",
        "action",
        "timestamp",
    )
    validators = {
        **dict.fromkeys(
            (*required, "model_version", "prompt_hash"), lambda v: type(v) is str
        ),
        "timestamp": read_instant,
        "risk_score": lambda v: is_number(v) and 0 <= v <= 1,
        "latency_ms": lambda v: is_number(v) and v >= 0,
        "llm_used": lambda v: type(v) is bool,
        "reasons": lambda v: type(v) is list and all(type(item) is str for item in v),
        "decision": lambda v: v in vocabulary.DECISIONS,
        "policy_result": lambda v: v in vocabulary.VERDICTS,
        "dataset_source": lambda v: v in vocabulary.DATASET_SOURCES,
    }
    fields = {name: event[name] for name in validators if name in event}
    if fields.keys() >= set(required) and all(
        validators[name](value) for name, value in fields.items()
    ):
        fields["event_time"] = read_instant(fields.pop("timestamp"))
        return fields
    return None


def test_audit_line_parser_matches_reference(spark):
    rng = random.Random(9)
    field_names = [
        name for name in schemas.AUDIT_RECORDS.names if name != "scenario_type"
    ]
    string_fields = ("event_id", "trace_id", "transaction_id", "agent_name", "action")
    required_pairs = [
        ("timestamp", VALUES[-1]),
        *((name, '"7"') for name in string_fields),
    ]
    lines = [make_fuzzed_json(rng, required_pairs, field_names) for _ in range(6000)]
    rows = collect_rows(audit.parse_lines(make_df(spark, "line string", zip(lines))))
    for row in rows:
        event = parse_event(row["line"])
        assert row["is_good"] == (event is not None) == (row["violations"] == []), row
        assert all(row[name] == value for name, value in (event or {}).items()), row
    assert 1000 < sum(row["is_good"] for row in rows) < 5000


def split_fields(line):
    """Split a CSV line into fields character by character; return None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.replace('"', "")
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else fields


def test_delivery_line_parser_matches_reference(spark):
    rng = random.Random(10)
    cells = ["", "1", " 2 ", '"3"', '""', '"a,b"', '"a""b"', '""""', "é", '"\n"']
    lines = [corrupt_text(rng, ",".join(rng.choices(cells, k=12))) for _ in range(4000)]
    field_names = schemas.TRANSACTIONS.names
    lines_df = make_df(spark, "line_no int, line string", enumerate(lines, start=2))
    for row in collect_rows(deliveries.parse_lines(lines_df)):
        fields = split_fields(row["line"]) or []
        expected = dict.fromkeys(field_names) | {
            name: text or None for name, text in zip(field_names, fields)
        }
        is_malformed = len(fields) != len(field_names)
        for name in ("amount", "label"):
            if expected[name] is not None:
                expected[name] = (
                    int(expected[name]) if expected[name].strip(" ").isdigit() else None
                )
                is_malformed |= expected[name] is None
        assert {name: row[name] for name in field_names} == expected, row
        assert row["malformed"] == is_malformed, row
