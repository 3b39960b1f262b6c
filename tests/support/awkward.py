"""Small tables full of edge cases. Everything in them is made up for the tests.

Times fall on and next to ticks, buckets, hours and days. Runs overlap, tie and never end. Series
reset, repeat and change their label order. Texts are deliberately corrupted.
"""

import json
import random

from tests.support.tables import DAY, HOUR, at, target

_SCOPES = [("shop", "acc"), ("shop", "perf"), ("Shop ", "acc")]
# Events cluster within minutes of these offsets, most of which are hour or day boundaries.
_BURST_OFFSETS = [0, 400, HOUR, 6 * HOUR, 12 * HOUR, DAY, DAY + 2 * HOUR, 2 * DAY]
_TAGS = [
    "gatling",
    "jmeter",
    "spring",
    "kubernetes",
    "docker",
    "jfr",
    "http",
    "broker",
    "k6",
]
_NOT_FINITE = [float("nan"), float("inf"), float("-inf")]
_NAMES = ["home", "Home", "a | b", "é", "\U0001f600", "\uffee", "", None]

_POOL_LABELS = {"pool": ["main", None], "pod": ["web-1a-x", None]}
_CLIENT_LABELS = {"httpclient": ["partner", None], "instance": ["i1", "i2"]}
_CONTAINER_LABELS = {
    "namespace": ["acc"],
    "pod": ["web-1a-x", "web-1a-x", "-b-c"],
    "container": ["app", "app", "POD"],
    "image": ["web:1", "web:1", "web:1", ""],
    "node": ["n1", "n1", None],
}
# Each entry: metrics that share labels, the possible label values, and the scale of the samples.
_METRIC_FAMILIES = [
    (
        [f"hikaricp_connections_{m}" for m in ("active", "idle", "pending", "max")],
        _POOL_LABELS,
        12,
    ),
    (
        [
            *[
                f"hikaricp_connections_{phase}_seconds_{suffix}"
                for phase in ("acquire", "usage")
                for suffix in ("sum", "count")
            ],
            "hikaricp_connections_timeout_total",
        ],
        _POOL_LABELS,
        5,
    ),
    (
        [
            f"httpcomponents_httpclient_pool_total_{m}"
            for m in ("connections", "max", "pending")
        ],
        {**_CLIENT_LABELS, "state": ["leased", "leased", "available"]},
        3,
    ),
    (
        ["http_server_requests_seconds_count", "http_server_requests_seconds_sum"],
        {"uri": ["/", None], "status": ["200", "503"]},
        9,
    ),
    (
        [
            "system_cpu_usage",
            "system_cpu_count",
            "process_open_fds",
            "jvm_threads_states_threads",
        ],
        {
            "kubernetes_pod_name": ["p", None],
            "kubernetes_name": ["k"],
            "state": ["new", None],
        },
        4,
    ),
    (
        ["logback_events_total", "jvm_gc_memory_promoted_bytes_total"],
        {"level": ["warn", "info", None], "job": ["ledger-web", "other"]},
        7,
    ),
    (
        [f"jvm_gc_pause_seconds_{suffix}" for suffix in ("count", "sum", "max")],
        {
            "action": ["end of minor GC", "end of major GC", "other"],
            "cause": ["full", None],
        },
        90,
    ),
    (
        ["jvm_memory_used_bytes", "jvm_memory_max_bytes"],
        {
            "area": ["heap", None],
            "id": ["G1 Old Gen", "meta"],
            "instance": ["i1", None],
        },
        1e9,
    ),
    (
        ["container_cpu_usage_seconds_total", "container_memory_working_set_bytes"],
        _CONTAINER_LABELS,
        30,
    ),
    (
        [
            "container_cpu_cfs_periods_total",
            "container_cpu_cfs_throttled_periods_total",
        ],
        _CONTAINER_LABELS,
        9,
    ),
    (["kube_pod_container_status_restarts_total"], _CONTAINER_LABELS, 1),
    (
        ["kube_pod_container_resource_limits"],
        {**_CONTAINER_LABELS, "resource": ["cpu", "cpu", "memory"]},
        1,
    ),
    (
        ["node_cpu_seconds_total"],
        {"mode": ["idle", "idle", "user"], "cpu": ["0", "1"]},
        9,
    ),
    (["executor_queued_tasks"], {"name": ["a", "b"]}, 110),
    (
        ["traces_spanmetrics_calls_total"],
        {"span_name": ["get", None], "request_name": ["a", "b"]},
        9,
    ),
]

_LOG_LINES = [
    '{"level":"INFO","class":"Shop","thread":7,"message":"caf\\u00e9 \\"x\\"\\n","ratio":1.50}',
    '{"a":{"b":{"c-d":{"e":1e3,"f":null}},"g":[1,{"h":2}]},"a_b":true,"a-b":"z","é":-0,"":"x"}',
    '{"message":"{\\"x\\":1}","class":{"k":1},"thread":[2],"host":"h","host_extracted":"g"}',
    '{"_entry":"{\\"_entry\\":\\"deep\\"}","host":"relay","level":"","try":1,"zone":"eu"}',
    '{"\\u005fentry":"escaped key","zone":":odd:"}',
    '{"_entry":5,"zone":"eu"}',
    ' { "class" : "spaced" , "message" : false } ',
    '{"a":1} {"b":2}',
    '{"a":1},"b":2',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    "{1:2}",
    '[{"a":1}]',
    "{}",
    "null",
    "",
    json.dumps(
        {
            "message": '{"request_name":"home","status_code":200,"url":["u"],"method":true}'
        }
    ),
    json.dumps(
        {"message": '{"request_name":"Home ","status_code":"5xx","message":"a\\tb"}'}
    ),
    json.dumps({"message": '{"request_name":7}'}),
    json.dumps({"message": {"request_name": "not a string message"}}),
]

_HEX = "0123456789abCDEF"
_NANOS = "1743984000123456789"
_LINE_FORMATS = {
    "request_log": [
        "REQUEST\t\thome \t1743984000000\t1743984000250\tOK\t ",
        "REQUEST\tg\t\t5\t5\tKO\t",
        "REQUEST\tg\tback\t9\t8\tOK\t",
        "USER\tshopper\tSTART\t1",
    ],
    "scrape": [
        'a:b_total{x="1",service="web",job="",} -1.5e3 1743984000000',
        'm{path="C:\\\\new\\n\\"q\\", }",instance="own"} +Inf',
        'm{a="1",a=""} 1',
        "m{} 1e999",
        "plain 4",
        "# HELP m text",
    ],
    "agent_line": [
        f"cpu,host=a\\ b\\,c\\=d time_user=1,usage=2i,up=true {_NANOS}",
        'my\\ db,test_environment=lab note="a \\"b\\", c=1",time_x=-1.5e2,big=1e999',
        "disk,fstype=tmpfs used=1",
        "disk,fstype=tmpfs used=1,used=2",
        "m,a=1,a=2 x=1 9999999999999999999",
        "m,a=b\\c x=1 9999999999999999999",
    ],
    "graphite": [
        "gatling2.shop.acc.sim.users.all.active 7 1743984000",
        "gatling2.shop.acc.sim.home.ok.count 1e2 0",
        "gatling2.sim.users.buyer.done -1.5 9999999999",
        "gatling2.sim..ko.max 3 1743984000",
        "other.path 1e999 1",
    ],
}
_OTLP_SPAN = {
    "traceId": _HEX * 2,
    "spanId": _HEX,
    "parentSpanId": "",
    "name": "get",
    "startTimeUnixNano": _NANOS,
    "endTimeUnixNano": "9999999999999999999",
    "attributes": [
        {"key": "test-run-id", "value": {"stringValue": "first"}},
        {"key": "request-name", "value": {"stringValue": "home"}},
        {"key": "test-run-id", "value": {"stringValue": "last"}},
        {"key": "request-name", "value": {"intValue": "7"}},
    ],
}
_JSON_FORMATS = {
    "log_push": {
        "streams": [
            {
                "stream": {"service": "web", "b": "2", "a": "", "c": None, "a1": "x"},
                "values": [
                    [_NANOS, 'a "line"'],
                    ["1", "old"],
                    [5, "x"],
                    [_NANOS, 7],
                    "x",
                    None,
                ],
            },
            {"stream": {}, "values": []},
            {"values": [["1743379200000000000", "just in time"], [_NANOS, "a", "b"]]},
        ]
    },
    "zipkin": [
        {
            "traceId": _HEX,
            "id": _HEX,
            "parentId": "",
            "timestamp": 1743984000000000,
            "duration": 1.5,
        },
        {"traceId": _HEX, "id": _HEX, "timestamp": "1743984000000000"},
        7,
        {
            "traceId": _HEX * 2,
            "id": _HEX,
            "parentId": "AB",
            "name": "get",
            "timestamp": 1743984000000001,
            "duration": 12,
            "localEndpoint": {"serviceName": "web"},
            "tags": {"test-run-id": "r", "request-name": "home", "code": 200},
        },
    ],
    "otlp": {
        "resourceSpans": [
            {
                "resource": {
                    "attributes": [
                        {"key": "service.name", "value": {"stringValue": "w"}}
                    ],
                },
                "scopeSpans": [{"spans": [_OTLP_SPAN, {"spanId": _HEX}]}, {}],
            },
            {},
            {
                "scopeSpans": [
                    {
                        "spans": [
                            {**_OTLP_SPAN, "endTimeUnixNano": "5", "attributes": None}
                        ]
                    },
                ],
            },
        ]
    },
    "check_feed": [
        {"time": 1743984000000, "label": " a ", "meetsRequirementTrue": "007"},
        {"time": "2025-04-07T01:02:03.5Z", "label": 7, "meetsRequirementFalse": 1.0},
        {
            "time": "2025-04-07T01:02Z",
            "meetsRequirementTrue": -1,
            "meetsRequirementFalse": 3,
        },
        {"time": "2025-02-30T00:00:00Z"},
        [],
        {"time": "1743984000000"},
    ],
}


class _EdgeCaseGenerator(random.Random):
    def scope(self, nullable: bool = True) -> dict:
        scopes = [*_SCOPES, (None, None)] if nullable else _SCOPES
        selected = self.choices(scopes, weights=[8, 2, 1, 1][: len(scopes)])[0]
        return dict(zip(["system_under_test", "test_environment"], selected))

    def moment(self) -> float:
        jitter = self.choice([0, 0, 1e-6, -1e-6, round(self.uniform(0, 5), 3)])
        return self.choice(_BURST_OFFSETS) + 5 * self.randint(-14, 22) + jitter

    def spoil(self, value: float) -> float:
        return self.choice(_NOT_FINITE) if self.random() < 0.03 else value

    def corrupt(self, text: str) -> str:
        """Truncate the text, or delete, duplicate or insert one non-digit character."""
        pos = self.randrange(len(text) + 1)
        extra_char = self.choice(' ,="\\{}[]:.-\t\rex')
        mutations = [text[:pos], text[:pos] + extra_char + text[pos:]]
        if not text[pos : pos + 1].isdigit():
            mutations += [text[:pos] + text[pos + 1 :], text[: pos + 1] + text[pos:]]
        return self.choice(mutations)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 15)
        self.shuffle(rows)
        return rows

    def test_runs(self) -> list[dict]:
        runs = []
        for index, burst_offset in enumerate(_BURST_OFFSETS * 3):
            start = burst_offset + self.choice([-60, -60, -44.5, -30])
            duration = self.choice([120, 150, 163.25])
            end = {5: None, 9: start - 1, 13: start + 2 * DAY, 17: 900 * 365 * DAY}.get(
                index, start + duration
            )
            runs.append(
                {
                    "run_id": f"{self.choice('rRé')}{index}",
                    **self.scope(nullable=False),
                    "workload": self.choice(["loadTest"] * 5 + ["stressTest"]),
                    "team": self.choice(["core", "Core", "", None]),
                    "start_ts": at(start),
                    "end_ts": None if end is None else at(end),
                    "ramp_up_s": self.choice([None, 0, 15, 30, 30]),
                    "is_baseline": self.choice([True, True, False, None]),
                    "tags": self.choice(
                        [None, *[[None, "rest", *self.choices(_TAGS, k=12)]] * 6]
                    ),
                    "variables": {
                        "container-filter": self.choice(["web", "^db", "(", None])
                    },
                }
            )
        return runs

    def run_config(self, run_ids: list[str]) -> list[dict]:
        return [
            {
                "run_id": self.choice([*run_ids, "unknown"]),
                "config_key": self.choice("abc"),
                "config_value": self.choice(["1", "1", "1 ", "", None]),
                "tags": self.choice(
                    [None, [], [None], ["x", "y"], ["y", "x", "y", None]]
                ),
            }
            for _ in range(120)
        ]

    def rule_documents(self) -> list[dict]:
        def make_check(doc_id: str, **rule) -> dict:
            panel_fields = {"profile": "http", "dashboard": "gateway", "panel_id": 2}
            return {
                "kind": "check",
                "doc_id": doc_id,
                **panel_fields,
                "check_rule": rule,
            }

        limit = {"op": "gt", "threshold": 4.0}
        documents = [
            make_check(
                "any-workload",
                evaluate="max",
                requirement=limit,
                no_data_value=float("nan"),
            ),
            make_check(
                "filtered",
                evaluate="avg",
                series_regex="^h",
                requirement=limit,
                no_data_value=4,
            ),
            make_check(
                "rise-only", evaluate="max", comparison={"op": "pst", "allowed": 1.0}
            ),
            make_check(
                "rise-only",
                evaluate="max",
                comparison={"op": "pst", "allowed": float("inf")},
            ),
            make_check("empty", evaluate="max"),
            make_check("hollow", evaluate="max", requirement={}),
            {"kind": "check", "doc_id": "bare"},
            {
                "kind": "profile",
                "doc_id": "also-http",
                "profile": "http",
                "tags": ["k6", None],
            },
            {"kind": "binding", "doc_id": "broken", "binding": {"value_regex": "["}},
            {
                "kind": "binding",
                "doc_id": "fixed",
                "profile": "http",
                "binding": {
                    "split_variable": "service",
                    "fixed_values": ["a", "a", "", None],
                },
            },
            {
                "kind": "classification",
                "doc_id": "nowhere",
                "classification": {"ignored": True},
            },
            {
                "kind": "compare",
                "doc_id": "odd",
                "compare": {"series": "é", "statistic": "mode"},
            },
            {
                "kind": "compare",
                "doc_id": "lenient",
                "panel_id": 8,
                "compare": {"n_threshold": 1},
            },
        ]
        return [{"doc_no": 1000 + index, **doc} for index, doc in enumerate(documents)]

    def load_requests(self) -> list[dict]:
        rows = []
        for _ in range(2500):
            sent_at = self.moment()
            bucket = sent_at // 10 * 10
            arrivals = [sent_at] * 6 + [
                bucket + 10,
                bucket + 10.000001,
                bucket + 30,
                bucket + 31,
            ]
            latency_factor = 4 if sent_at > DAY - 100 else 1
            rows.append(
                {
                    "ts": at(sent_at),
                    "arrival_ts": at(self.choice([*arrivals, sent_at - HOUR])),
                    **self.scope(),
                    "tool": self.choice(["gatling"] * 6 + ["jmeter", "k6"]),
                    "simulation": self.choice(["main"] * 6 + [None]),
                    "name": self.choice(["home"] * 12 + _NAMES),
                    "outcome": self.choice(["OK"] * 9 + ["KO", "ok", None]),
                    "label": self.choice(_NAMES),
                    "success": self.choice(["true", "true", "false", "TRUE"]),
                    "duration_ms": self.choice(
                        [latency_factor * self.randint(200, 260)] * 30
                        + [0, 800, 1200, -1, None]
                    ),
                    "error": self.choice(["timeout", "", None]),
                }
            )
        return self.with_repeats(rows)

    def series(
        self, metric: str, base_fields: dict, labels: dict, scale: float, times: list
    ) -> list[dict]:
        is_counter = metric.endswith(("_total", "_count", "_sum", "_bucket"))
        value = 0.0
        rows = []
        for time in times:
            step = self.choice([0, self.random() * scale, self.random() * scale])
            if is_counter:
                value = step if self.random() < 0.08 else value + step
            else:
                value = self.choice([step, step, scale, -1.0])
            names = self.sample(sorted(labels), len(labels))
            shuffled = {name: labels[name] for name in names} | self.choice(
                [{}, {}, {"blank": ""}]
            )
            row = {"ts": at(time), **base_fields, "metric": metric, "labels": shuffled}
            if self.random() < 0.93:
                rows.append({**row, "value": self.spoil(value)})
            if self.random() < 0.05:
                rows.append({**row, "value": value / 2})
        return rows

    def scrape_times(self, burst_offset: int) -> list[float]:
        interval = self.choice([5, 15, 15, 40])
        offset = self.choice([0, 0, 1e-6, 2.345])
        start = burst_offset - self.choice([75, 60, 15])
        return [
            start + offset + interval * n
            for n in range(self.randint(2, 170 // interval))
        ]

    def metric_samples(self) -> list[dict]:
        rows = []
        for burst_offset in _BURST_OFFSETS:
            for metrics, label_values, scale in _METRIC_FAMILIES * 3:
                base_fields = {
                    **self.scope(),
                    "service": self.choice(["web", "web", "", None]),
                }
                labels = {
                    name: self.choice(values) for name, values in label_values.items()
                }
                times = self.scrape_times(burst_offset)
                for metric in metrics:
                    if self.random() < 0.9:
                        rows += self.series(metric, base_fields, labels, scale, times)
            times = self.scrape_times(burst_offset)
            for upper_bound in self.sample(
                ["0.1", "0.10", "1", "2.5", "+Inf", "0", "x"], 6
            ):
                labels = {"span_name": "get", "le": upper_bound}
                rows += self.series(
                    "traces_spanmetrics_latency_bucket", {}, labels, 9, times
                )
        # One alert fires long enough to repeat its notification; another starts and resolves meanwhile.
        for system, start, end in [("stuck", 13, 23), ("brief", 14, 15.5)]:
            base_fields = {
                "system_under_test": system,
                "metric": "executor_queued_tasks",
                "labels": {},
            }
            times = range(start * HOUR, int(end * HOUR), 240)
            rows += [{"ts": at(time), **base_fields, "value": 51.0} for time in times]
        return self.with_repeats(rows)

    def agent_points(self) -> list[dict]:
        fields_by_measurement = {
            "docker_container_cpu": ["usage_percent"],
            "docker_container_mem": ["usage_percent", "limit"],
            "docker_container_net": ["rx_bytes", "tx_bytes"],
            "docker_container_blkio": ["io_service_bytes_recursive_write", "rx_bytes"],
            "jfr_cpu": ["jvmUser", "machineTotal", "machineTotal2"],
            "jfr_gc": ["duration_ms"],
        }
        rows = []
        for _ in range(1500):
            measurement = self.choice(list(fields_by_measurement))
            tags = {
                "container_name": self.choice(["web-1", "web-1", "db", None]),
                "service": self.choice(["web", "web", None]),
                "generation": self.choice(["young", "old", "Old"]),
            }
            values = {
                field: self.choice([self.spoil(self.uniform(0, 100))] * 9 + [None])
                for field in fields_by_measurement[measurement]
            }
            point = {"measurement": measurement, "field_values": values}
            tags = dict(self.sample(list(tags.items()), 3))
            rows.append(
                {"ts": at(self.moment()), **self.scope(), **point, "tags": tags}
            )
        return self.with_repeats(rows)

    def panel_points(self) -> list[dict]:
        rows = []
        panels = [
            ("gateway", 2),
            ("gateway", 1),
            ("gateway", 8),
            ("broker", 5),
            ("broker", 9),
        ]
        for burst_offset in _BURST_OFFSETS:
            for dashboard, panel_id in panels:
                for series in self.sample(
                    ["home", "é", "whole_host"], self.choice([2, 3, 3])
                ):
                    base_value = self.choice([4, 4, 4, 16, 64])
                    scope = self.scope(nullable=False)
                    series_key = {
                        "dashboard": dashboard,
                        "panel_id": panel_id,
                        "series": series,
                    }
                    for _ in range(self.choice([3, 25, 25])):
                        value = self.spoil(base_value + self.randint(0, 3) / 4)
                        timestamp = at(burst_offset + 5 * self.randint(-12, 20))
                        point = {
                            "ts": timestamp,
                            "value": self.choice([value] * 20 + [None]),
                        }
                        rows.append({**point, **scope, **series_key, "instance": ""})
        return self.with_repeats(rows)

    def trace_spans(self, run_ids: list[str]) -> list[dict]:
        rows = []
        for trace_index in range(60):
            start, span_count = self.moment(), self.choice([1, 3, 8, 30])
            arrival, is_chain = start, self.random() < 0.2
            for index in [*range(span_count), *self.choices(range(span_count), k=2)]:
                arrival += self.choice([0.5, 0.5, 1, 10, 10.000001, 400])
                parent_ids = [
                    None,
                    "lost",
                    *[str(self.randrange(span_count)) for _ in range(4)],
                ]
                attributes = {
                    "test-run-id": self.choice([run_ids[0]] * 5 + [run_ids[1], None]),
                    "request-name": self.choice(["home"] * 5 + ["home\n", "Home", ""]),
                }
                rows.append(
                    {
                        "trace_id": f"{trace_index + 0xABC:032x}",
                        "span_id": str(index),
                        "parent_span_id": (
                            str(index - 1) if is_chain else self.choice(parent_ids)
                        ),
                        "service": self.choice(["web", "web", "api", None]),
                        "span_name": self.choice(["get", None]),
                        "start_ts": at(start + self.choice([0, 0, -1, 2])),
                        "duration_us": self.choice(
                            [None, -5, 0, 2000, 100_000, 4_100_000, 5_000_000]
                        ),
                        "arrival_ts": at(arrival),
                        "attributes": self.choice([attributes] * 8 + [None]),
                    }
                )
        return self.with_repeats(rows)

    def log_entries(self) -> list[dict]:
        rows = []
        for _ in range(1500):
            logged_at = self.moment()
            trace_id = f"{self.randrange(60) + 0xABC:032x}"
            trace_lines = [
                f"{trace_id} and {trace_id}",
                f"x{trace_id}G",
                f"{trace_id}0",
                trace_id.upper(),
            ]
            line = self.choice([*_LOG_LINES, self.choice(trace_lines)])
            labels = {
                "level": self.choice(["INFO", "ERROR", "DEBUG", "DEBUG", "info", None]),
                "service_name": self.choice(["unknown_service", "web"]),
                **self.choice(
                    [{}, {"host": "h"}, {"host": "", "host_extracted": "old"}]
                ),
            }
            delay = self.choice([0] * 6 + [-HOUR, 100, 168 * HOUR, 168 * HOUR + 1e-6])
            rows.append(
                {
                    "ts": at(logged_at),
                    "arrival_ts": at(logged_at) + (at(delay) - at(0)),
                    **self.scope(),
                    "service": self.choice(["web"] * 5 + [None]),
                    "labels": labels,
                    "line": self.corrupt(line) if self.random() < 0.4 else line,
                }
            )
        return self.with_repeats(rows)

    def profile_samples(self) -> list[dict]:
        stacks = [
            None,
            [],
            [None],
            *[self.choices([*"abcd", None], k=4) for _ in range(20)],
        ]
        return [
            {
                "ts": at(self.moment()),
                **self.scope(),
                "service": self.choice(["web", "web", None]),
                "profile_type": self.choice(["cpu", "cpu", "mem"]),
                "frames": self.choice(stacks),
                "weight": self.choice([1, 1, 5, 0, -1, None]),
            }
            for _ in range(400)
        ]

    def db_statements(self) -> list[dict]:
        return [
            {
                "ts": at(self.moment()),
                **self.scope(),
                "sql_text": " SELECT 1\n",
                "query_time_s": self.choice([0.01, 0.1, 0.11, *_NOT_FINITE]),
                "used_index": self.choice([True, False, None]),
            }
            for _ in range(80)
        ]

    def raw_payloads(self) -> list[dict]:
        payloads = []
        for fmt, lines in _LINE_FORMATS.items():
            for _ in range(40):
                fuzzed_lines = [
                    self.corrupt(line) if self.random() < 0.6 else line
                    for line in lines
                ]
                payloads.append(
                    (fmt, self.choice(["\n", "\r\n", "\n\n"]).join(fuzzed_lines))
                )
        for fmt, document in _JSON_FORMATS.items():
            texts = [json.dumps(document), json.dumps(document, indent=1)]
            texts += [self.corrupt(texts[0]) for _ in range(150)]
            payloads += [
                (fmt, text)
                for text in [*texts, texts[0] + "x", "[]", "{}", "7", "null"]
            ]
        payloads += [
            (fmt, body)
            for fmt in [*_LINE_FORMATS, *_JSON_FORMATS]
            for body in (None, "")
        ]
        return [
            {
                "payload_id": 10_000 + index,
                "received_ts": at(0),
                "wire_format": fmt,
                **self.scope(),
                "job": self.choice(["scraper", None]),
                "instance": self.choice(["target:80", ""]),
                "body": body,
            }
            for index, (fmt, body) in enumerate(payloads)
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    runs = generator.test_runs()
    run_ids = [run["run_id"] for run in runs]
    return {
        "test_runs": runs,
        "run_config": generator.run_config(run_ids),
        "rule_documents": generator.rule_documents(),
        "load_requests": generator.load_requests(),
        "metric_samples": generator.metric_samples(),
        "agent_points": generator.agent_points(),
        "panel_points": generator.panel_points(),
        "trace_spans": generator.trace_spans(run_ids),
        "log_entries": generator.log_entries(),
        "profile_samples": generator.profile_samples(),
        "db_statements": generator.db_statements(),
        "raw_payloads": generator.raw_payloads(),
        "panel_targets": [
            target(1001, series_parts=["{{node}}|", None], instance_column="workload"),
            target(
                1002,
                series_parts=[],
                pooled_parts=[],
                filters={"test_environment": "acc"},
            ),
            target(1003, source="nothing"),
            target(1004, series_parts=["{nothing}"]),
            target(1005, filters={"nothing": None}),
        ],
    }
