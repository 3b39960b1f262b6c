"""Ingestion tests and pure-Python reference parsers, which yield None for invalid records."""

import math
import re
from datetime import datetime, timedelta, timezone

import pytest

from rampline.plans import requests
from rampline.sources.formats import graphite
from rampline.sources.ingest import ingest as ingest_payloads
from rampline.sources.inputs import read_payload_files, read_rule_files, read_table
from tests.support.plain_json import (
    get_literal_text,
    load,
    member,
    format_labels,
    scalar,
    string,
)
from tests.support.tables import (
    at,
    frame,
    rows,
)

NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
SCOPE_COLUMNS = ("system_under_test", "test_environment")


def whole(text: str | None, max_digits: int) -> int | None:
    return int(text) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", text or "") else None


def moment(micros: int) -> datetime:
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def parse_hex_id(value, *lengths: int) -> str | None:
    is_hex = re.fullmatch("[0-9a-fA-F]+", string(value) or "") and len(value) in lengths
    return value.lower() if is_hex else None


def get_scope(payload: dict) -> list[str]:
    return [payload[name] or "" for name in SCOPE_COLUMNS]


def by_line(parse_line):
    """Build a payload parser from a line parser that returns rows, or None for an invalid line."""

    def parse(payload: dict):
        for line_no, line in enumerate((payload["body"] or "").split("\n"), start=1):
            line = line.removesuffix("\r")
            parsed = parse_line(line, payload) if line else []
            yield from [None] if parsed is None else [(line_no, *row) for row in parsed]

    return parse


@by_line
def request_log(line: str, payload: dict):
    fields = line.split("\t")
    if fields[0] != "REQUEST":
        return []
    if len(fields) != 7 or fields[5] not in ("OK", "KO"):
        return None
    start = whole(fields[3], 13)
    end = whole(fields[4], 13)
    ok = fields[5] == "OK"
    if start is None or end is None or end < start:
        return None
    error = None if ok else fields[6]
    return [
        (*get_scope(payload), moment(start * 1000), fields[2], ok, end - start, error)
    ]


@by_line
def scrape(line: str, payload: dict):
    if line.startswith("#"):
        return []
    metric = re.match("([A-Za-z_:][A-Za-z0-9_:]*)?", line)[0]
    rest, labels = line[len(metric) :], {}
    if rest.startswith("{"):
        rest = rest[1:]
        while pair := re.match(
            r'([A-Za-z_]\w*)="((?:[^"\\]|\\[\\"n])*)"(,|(?=}))', rest, re.ASCII
        ):
            if pair[1] in labels:
                return None
            labels[pair[1]] = re.sub(
                r"\\(.)", lambda m: m[1].replace("n", "\n"), pair[2]
            )
            rest = rest[pair.end() :]
        if not rest.startswith("}"):
            return None
        rest = rest[1:]
    unexpected_text, *tokens = rest.split(" ")
    if not metric or unexpected_text or len(tokens) not in (1, 2):
        return None
    if not re.fullmatch(f"{NUMBER_PATTERN}|NaN|[+-]Inf", tokens[0]):
        return None
    if tokens[1:] and whole(tokens[1], 13) is None:
        return None
    ts = moment(int(tokens[1]) * 1000) if tokens[1:] else payload["received_ts"]
    target_labels = {name: payload[name] for name in ("job", "instance")}
    labels = target_labels | {name: text for name, text in labels.items() if text}
    service = labels.pop("service", "")
    value = float(tokens[0])
    value = value if math.isfinite(value) else None
    return [(*get_scope(payload), service, metric, format_labels(labels), ts, value)]


class AgentLineParser:
    """Parses an agent line from left to right, raising ValueError on unexpected input."""

    def __init__(self, text: str):
        self.rest = text

    def take(self, pattern: str) -> str:
        match = re.match(pattern, self.rest, re.DOTALL)
        if not match:
            raise ValueError(self.rest)
        self.rest = self.rest[match.end() :]
        return match[0]

    def name(self) -> str:
        return re.sub(r"\\([ ,=])", r"\1", self.take(r"(\\[ ,=]|[^ ,=])+"))

    def pairs(self, read_value) -> dict:
        parsed = {}
        while not parsed or self.take(",?"):
            name = self.name()
            if name in parsed:
                raise ValueError(name)
            self.take("=")
            parsed[name] = read_value()
        return parsed


@by_line
def agent_line(line: str, payload: dict):
    if line.startswith("#"):
        return []
    parser = AgentLineParser(line)
    try:
        measurement = parser.name()
        tags = parser.pairs(parser.name) if parser.take(",?") else {}
        parser.take(" ")
        fields = parser.pairs(
            lambda: parser.take(rf'-?\d+i|{NUMBER_PATTERN}|true|false|"([^"\\]|\\.)*"')
        )
        nanos = parser.take(r"( [0-9]{1,19})?\Z")
    except ValueError:
        return None
    if measurement == "disk" and tags.get("fstype") in ("tmpfs", "devtmpfs", "devfs"):
        return []
    ts = moment(int(nanos) // 1000) if nanos else payload["received_ts"]
    scope = [tags.pop(name, payload[name]) or "" for name in SCOPE_COLUMNS]
    numeric_fields = {
        name: float(text.rstrip("i"))
        for name, text in fields.items()
        if text[0] not in 'tf"'
    }
    return [
        (name, *scope, measurement, format_labels(tags), ts, value)
        for name, value in numeric_fields.items()
        if math.isfinite(value)
        and not (measurement == "cpu" and name.startswith("time_"))
    ]


@by_line
def graphite_line(line: str, _: dict):
    tokens = line.split(" ")
    if len(tokens) != 3 or not tokens[0] or not re.fullmatch(NUMBER_PATTERN, tokens[1]):
        return None
    if whole(tokens[2], 10) is None or not math.isfinite(float(tokens[1])):
        return None
    match tokens[0].split("."):
        case ["gatling2", system, environment, simulation, "users", request, field]:
            series_key = (
                "gatling2_users",
                system,
                environment,
                simulation,
                request,
                "",
                "",
                field,
            )
        case ["gatling2", system, environment, simulation, request, status, field]:
            series_key = (
                "gatling2",
                system,
                environment,
                simulation,
                request,
                status,
                "",
                field,
            )
        case ["gatling2", simulation, "users", scenario, field]:
            series_key = ("gatling2_users", "", "", simulation, "", "", scenario, field)
        case ["gatling2", simulation, request, status, field]:
            series_key = ("gatling2", "", "", simulation, request, status, "", field)
        case _:
            series_key = (tokens[0], "", "", "", "", "", "", "value")
    return [(*series_key, moment(int(tokens[2]) * 10**6), float(tokens[1]))]


def log_push(payload: dict):
    streams = member(load(payload["body"], dict), "streams")
    if streams is None:
        yield None
    for stream_no, stream in enumerate(streams or [], start=1):
        labels = {
            name: scalar(value) for name, value in stream.get("stream", {}).items()
        }
        service_key = [
            labels.pop(name, None) or "" for name in (*SCOPE_COLUMNS, "service")
        ]
        for entry_no, entry in enumerate(stream.get("values", []), start=1):
            match entry:
                case [str(nanos), str(line)] if whole(nanos, 19) is not None:
                    ts = moment(int(nanos) // 1000)
                    is_recent = payload["received_ts"] - ts <= timedelta(hours=168)
                    row = (
                        stream_no,
                        entry_no,
                        *service_key,
                        format_labels(labels),
                        ts,
                        line,
                    )
                    yield row if is_recent else None
                case _:
                    yield None


def zipkin(payload: dict):
    spans = load(payload["body"], list)
    if spans is None:
        yield None
    for span_no, span in enumerate(spans or [], start=1):
        trace_id = parse_hex_id(member(span, "traceId"), 16, 32)
        span_id = parse_hex_id(member(span, "id"), 16)
        start = whole(get_literal_text(member(span, "timestamp")), 16)
        if None in (trace_id, span_id, start):
            yield None
            continue
        duration = get_literal_text(span.get("duration")) or ""
        yield (
            span_no,
            trace_id.zfill(32),
            span_id,
            (string(span.get("parentId")) or "").lower() or None,
            string(member(span, "localEndpoint", "serviceName")),
            string(span.get("name")),
            moment(start),
            int(duration) if re.fullmatch(r"-?\d+", duration) else None,
            *[
                string(member(span, "tags", tag))
                for tag in ("test-run-id", "request-name")
            ],
        )


def otlp(payload: dict):
    def get_attribute(entity, key: str) -> str | None:
        values = {
            pair.get("key"): pair.get("value")
            for pair in member(entity, "attributes") or []
        }
        return string(member(values, key, "stringValue"))

    resources = member(load(payload["body"], dict), "resourceSpans")
    if resources is None:
        yield None
    spans = [
        (span, resource.get("resource"))
        for resource in resources or []
        for scope in resource.get("scopeSpans", [])
        for span in scope.get("spans", [])
    ]
    for span_no, (span, resource) in enumerate(spans, start=1):
        ids = parse_hex_id(span.get("traceId"), 32), parse_hex_id(
            span.get("spanId"), 16
        )
        start, end = (
            whole(scalar(span.get(f"{prefix}TimeUnixNano")), 19)
            for prefix in ("start", "end")
        )
        if None in (*ids, start):
            yield None
            continue
        yield (
            span_no,
            *ids,
            (string(span.get("parentSpanId")) or "").lower() or None,
            get_attribute(resource, "service.name"),
            string(span.get("name")),
            moment(start // 1000),
            None if end is None or end < start else (end - start) // 1000,
            get_attribute(span, "test-run-id"),
            get_attribute(span, "request-name"),
        )


def check_feed(payload: dict):
    def parse_timestamp(value) -> datetime | None:
        if whole(get_literal_text(value), 13) is not None:
            return moment(int(get_literal_text(value)) * 1000)
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?Z", string(value) or ""
        ):
            return None
        try:
            return datetime.fromisoformat(value)
        except ValueError:
            return None

    items = load(payload["body"], list)
    if items is None:
        yield None
    for item_no, item in enumerate(items or [], start=1):
        counts = [
            whole(scalar(member(item, f"meetsRequirement{met}")), 18)
            for met in (True, False)
        ]
        row = (
            item_no,
            parse_timestamp(member(item, "time")),
            string(member(item, "label")),
            *counts,
        )
        yield row if isinstance(item, dict) else None


def payload(wire_format: str, body: str, payload_id: int = 1) -> dict:
    return {
        "payload_id": payload_id,
        "received_ts": at(0),
        "wire_format": wire_format,
        "body": body,
    }


def test_custom_graphite_templates(spark):
    payloads_df = frame(spark, "raw_payloads", [payload("graphite", "k6.home.p95 7 1")])
    points_df = graphite.parse(
        payloads_df, [graphite.Template("k6", "k6.request.field")]
    )
    assert rows(points_df, "measurement", "request", "field", "value") == [
        ("k6", "home", "p95", 7.0)
    ]


def test_log_files_are_ingested_exactly_once(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    for name in ("first", "second"):
        (tmp_path / "logs" / f"{name}.log").write_text(
            f"RUN\tx\nREQUEST\t\t{name}\t5\t9\tOK\t\n"
        )
        payloads_df = read_payload_files(
            spark, f"{tmp_path}/logs", "request_log", test_environment="acc"
        )
        table = ingest_payloads(payloads_df, "request_log", f"{tmp_path}/out")
    assert rows(table.read(), *SCOPE_COLUMNS, "request_name", "duration_ms") == [
        ("", "acc", "first", 4),
        ("", "acc", "second", 4),
    ]


def test_rule_documents_are_read_from_json_files(spark, tmp_path):
    check_json = '{"evaluate": "max", "requirement": {"op": "lt", "threshold": 5}}'
    (tmp_path / "rules.json").write_text(
        f'[\n{{"doc_no": 1, "check_rule": {check_json}}}\n]'
    )
    documents_df = read_rule_files(spark, str(tmp_path))
    assert rows(documents_df, "doc_no", "check_rule.requirement.threshold") == [
        (1, 5.0)
    ]
