"""The span store returns complete traces and prunes unrelated partitions."""

import pytest

from rampline.cli import main
from rampline.plans import traces
from rampline.sources import hashed
from rampline.sources.slices import Slice
from rampline.sources.span_store import SpanStore, create_trace_ids_df
from tests.support.tables import DAY, HOUR, at, frame, rows, span, write_tables

TRACE, UNKNOWN = "ab" * 16, "cd" * 16
ROOT = span("root")
LATER = span("later", "root", start_ts=at(9 * DAY))
UNRELATED_SPANS = [
    span("a", trace_id=f"{n:032x}", start_ts=at(DAY)) for n in range(200)
]


def populate_span_store(spark, store_dir, *batches: list[dict]) -> SpanStore:
    for spans in batches:
        store = SpanStore(spark, str(store_dir)).load(
            frame(spark, "trace_spans", spans)
        )
    return store


def test_later_spans_are_added_to_their_trace_and_reloads_are_idempotent(
    spark, tmp_path
):
    store = populate_span_store(
        spark, tmp_path, [ROOT, ROOT, *UNRELATED_SPANS], [LATER], [ROOT, LATER]
    )
    assert store.spans.read().count() == store.index.read().count() == 202
    for max_listed in (0, 10):
        fetched = store.fetch(create_trace_ids_df(spark, [TRACE]), max_listed)
        assert rows(fetched, "span_id") == [("later",), ("root",)]


def test_trace_lookup_prunes_unrelated_day_partitions_and_buckets(spark, tmp_path):
    store = populate_span_store(spark, tmp_path, [ROOT, LATER, *UNRELATED_SPANS])
    required_buckets = rows(
        create_trace_ids_df(spark, [TRACE, UNKNOWN]).selectExpr(
            "pmod(xxhash64(trace_id), 32)"
        )
    )
    corrupt_dirs = [
        f"trace_days/bucket={n}"
        for n in range(hashed.BUCKETS)
        if (n,) not in required_buckets
    ]
    for partition in (f"trace_spans.parquet/day={at(DAY).date()}", *corrupt_dirs):
        (tmp_path / partition).mkdir(exist_ok=True)
        (tmp_path / partition / "broken.parquet").write_text(
            "not Parquet, made up for the test"
        )

    options = ["--input", str(tmp_path), "--save", f"{tmp_path}/opened"]
    assert main(["open_traces", *options, "--trace", TRACE, UNKNOWN, TRACE]) == 0
    assert rows(
        spark.read.parquet(options[-1]), "span_id", "found", "depth", "offset_us"
    ) == [
        ("", False, None, None),
        ("later", True, 1, 9 * DAY * 10**6),
        ("root", True, 0, 0),
    ]
    first_day = Slice(str(tmp_path), since=at(0), until=at(HOUR))
    assert rows(traces.trace_tree(store.spark, first_day), "span_id") == [
        ("later",),
        ("root",),
    ]


def test_slice_includes_spans_and_logs_of_a_multi_day_trace(spark, tmp_path):
    lines = [{"ts": at(day * DAY), "labels": {}, "line": TRACE} for day in (5, 12)]
    long_root = ROOT | {"duration_us": 10 * DAY * 10**6}
    source = write_tables(tmp_path, trace_spans=[long_root, LATER], log_entries=lines)
    first_day = Slice(source, since=at(0), until=at(HOUR))
    assert rows(traces.trace_tree(spark, first_day), "span_id") == [
        ("later",),
        ("root",),
    ]
    assert rows(traces.trace_logs(spark, first_day), "span_id", "log_ts") == [
        ("root", at(5 * DAY))
    ]


@pytest.mark.parametrize("spans", [[], [ROOT]], ids=["no spans", "one span"])
def test_error_lines_count_once_per_trace_and_require_exact_id_match(
    spark, tmp_path, spans
):
    texts = [f"{TRACE} {TRACE}", f"{TRACE},{UNKNOWN}", f"{TRACE}0", TRACE.upper()]
    lines = [
        {"ts": at(0), "labels": {"level": "ERROR"}, "line": text} for text in texts
    ]
    lines.append({"ts": at(0), "labels": {"level": "error"}, "line": TRACE})
    source = write_tables(tmp_path, trace_spans=spans, log_entries=lines)
    fetched = traces.fetch_traces(spark, source)
    expected = [(TRACE, bool(spans), 2), (UNKNOWN, False, 1)]
    assert rows(fetched, "trace_id", "found", "error_lines") == expected


def test_hash_bucketed_table_is_compacted_above_file_count_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hashed, "_SPARE_FILES_PER_BUCKET", 1.5)
    table = hashed.HashBucketedTable(spark, str(tmp_path), "id bigint", ["id"])
    for start in (0, 500):
        table.append(spark.range(start, start + 500))
    assert len(list(tmp_path.glob("bucket=*/*.parquet"))) == hashed.BUCKETS
    assert rows(table.find(spark.range(499, 2000))) == [(n,) for n in range(499, 1000)]
