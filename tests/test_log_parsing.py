"""Compare the JSON log parsing jobs with line-by-line Python reference implementations."""

import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col, posexplode

from rampline.functions.json_text import (
    ARRAY_SCHEMA,
    as_literal,
    parse_json,
    to_json_text,
    string_of,
)
from rampline.functions.times import SECOND
from rampline.operators.logs import extract_json_fields, log_rate
from rampline.plans import logs
from tests.support.plain_json import load, member, format_labels, scalar, string
from tests.support.tables import (
    assert_same_multiset,
    at,
    collect_dicts,
    frame,
    read_records,
    rows,
    seconds,
)


def flatten_scalars(document: dict, path: tuple = ()):
    for key, value in document.items():
        if isinstance(value, dict):
            yield from flatten_scalars(value, (*path, key))
        elif scalar(value) is not None:
            yield re.sub("[^A-Za-z0-9_]", "_", "_".join((*path, key))), scalar(value)


def read_request_messages(data_dir: str):
    for entry in read_records(data_dir, "log_entries"):
        message = load(string(member(load(entry["line"], dict), "message")), dict)
        if entry["labels"].get("level") == "DEBUG" and string(
            member(message, "request_name")
        ):
            yield entry, defaultdict(
                str, {key: scalar(value) or "" for key, value in message.items()}
            )


def test_json_fields(spark, data_dir):
    expected = []
    for entry in read_records(data_dir, "log_entries"):
        document = load(entry["line"], dict)
        pairs = [
            (name + "_extracted" if name in entry["labels"] else name, value)
            for name, value in flatten_scalars(document or {})
        ]
        extracted = [f"{name}={value}" for name, value in dict(sorted(pairs)).items()]
        error = "JSONParserErr" if document is None else None
        expected.append(
            (entry["ts"], entry["service"], entry["line"], extracted, error)
        )
    assert_same_multiset(rows(logs.log_json_fields(spark, data_dir)), expected)


def test_log_unpack(spark, data_dir):
    expected = []
    for entry in read_records(data_dir, "log_entries"):
        document, labels, line = (
            load(entry["line"], dict),
            entry["labels"],
            entry["line"],
        )
        is_packed = string(member(document, "_entry")) is not None
        if is_packed:
            line = document.pop("_entry")
            added = {
                key: value for key, value in document.items() if isinstance(value, str)
            }
            renamed = {
                f"{key}_extracted": value
                for key, value in added.items()
                if key in labels
            }
            labels = added | labels | renamed
        expected.append(
            (entry["ts"], entry["service"], is_packed, format_labels(labels), line)
        )
    assert_same_multiset(rows(logs.log_unpack(spark, data_dir)), expected)


def test_tail_app_logs_returns_latest_lines_per_service(spark, data_dir):
    by_service = defaultdict(list)
    for entry in read_records(data_dir, "log_entries"):
        service = (
            entry["system_under_test"],
            entry["test_environment"],
            entry["service"],
        )
        level = entry["labels"].get("level")
        if None not in service and level in ("INFO", "WARN", "ERROR"):
            by_service[service].append(
                (at(0) - entry["ts"], entry["line"], level, entry["ts"])
            )
    assert max(map(len, by_service.values())) > 100
    expected = []
    for service, lines in by_service.items():
        for position, (_, line, level, ts) in enumerate(sorted(lines)[:100], start=1):
            parts = [
                scalar(member(load(line, dict), key))
                for key in ("class", "thread", "message")
            ]
            expected.append(
                (*service, position, ts, " ".join([level, *[p or "" for p in parts]]))
            )
    assert_same_multiset(rows(logs.tail_app_logs(spark, data_dir)), expected)


def test_request_log_lines(spark, data_dir):
    template = "{request_name} status_code {status_code} {method} {url} {message}"
    expected = [
        (
            entry["ts"],
            fields["request_name"],
            fields["status_code"],
            template.format_map(fields),
        )
        for entry, fields in read_request_messages(data_dir)
    ]
    assert_same_multiset(rows(logs.request_log_lines(spark, data_dir)), expected)


def test_request_log_rate(spark, data_dir):
    counts = Counter()
    for entry, fields in read_request_messages(data_dir):
        if entry["labels"].get("service_name") == "unknown_service":
            first_tick = -(-seconds(entry["ts"]) // 15) * 15
            counts.update(
                (fields["request_name"], at(first_tick + 15 * n)) for n in range(4)
            )
    expected = [(*key, count, count / 60) for key, count in counts.items()]
    assert_same_multiset(rows(logs.request_log_rate(spark, data_dir)), expected)


def test_log_rate_when_window_is_not_a_multiple_of_step(spark):
    lines = frame(spark, "ts timestamp", [(at(0),), (at(9),)])
    rate = log_rate(lines, [], window=15 * SECOND, step=10 * SECOND)
    assert rows(rate, "tick_ts", "line_count") == [(at(0), 1), (at(10), 2), (at(20), 1)]


def test_extracts_only_named_fields(spark):
    lines = frame(
        spark, "log_entries", [{"labels": {"b": "x"}, "line": '{"a":1,"b":2,"c":3}'}]
    )
    extracted = extract_json_fields(lines, names=["a", "b"])
    assert collect_dicts(extracted)[0]["fields"] == {"a": "1", "b_extracted": "2"}


def test_extraction_considers_every_value_of_a_duplicate_key(spark):
    lines = frame(
        spark, "log_entries", [{"labels": {}, "line": '{"a":"z","a":{"b":1},"a":"y"}'}]
    )
    assert collect_dicts(extract_json_fields(lines))[0]["fields"] == {
        "a": "z",
        "a_b": "1",
    }


def test_long_and_deeply_nested_lines_are_parsed_without_truncation(spark):
    long_line = '{"text":"' + 'a\\"b\\\\' * 100_000 + '","last":1}'
    deep_line = '{"k":' * 60 + "1.0" + "}" * 60
    lines = [
        {"labels": {}, "line": line} for line in (long_line, deep_line, long_line[:-20])
    ]
    fields = [
        row["fields"]
        for row in collect_dicts(
            extract_json_fields(frame(spark, "log_entries", lines))
        )
    ]
    assert fields == [
        {"last": "1", "text": 'a"b\\' * 100_000},
        {"_".join("k" * 60): "1.0"},
        {},
    ]


def test_parser_limits_nesting_depth_and_key_length(spark):
    texts = ['{"k":' * depth + "1" + "}" * depth for depth in (900, 1100)]
    texts += [f'{{"{"k" * length}":1}}' for length in (50_000, 50_001)]
    parsed = frame(spark, "text string", [(text,) for text in texts]).select(
        parse_json("text").isNotNull().alias("is_read")
    )
    assert [row["is_read"] for row in collect_dicts(parsed)] == [
        True,
        False,
        True,
        False,
    ]


def test_json_nodes_preserve_type_and_literal_text(spark):
    input_df = frame(spark, "text string", [('["7", 7.50, {"a":[":x",true,null]}]',)])
    node = col("node")
    parsed = input_df.select(
        posexplode(parse_json("text", ARRAY_SCHEMA)).alias("at", "node")
    ).select(
        "at",
        string_of(node).alias("s"),
        as_literal(node).alias("l"),
        to_json_text(node).alias("j"),
    )
    assert rows(parsed) == [
        (0, "7", None, "7"),
        (1, None, "7.50", "7.50"),
        (2, None, None, '{"a":[":x",true,null]}'),
    ]
