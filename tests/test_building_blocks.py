"""Test the functions and operators used to build custom panels."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from rampline.functions import labels, numbers
from rampline.operators import frames, inventory, points, vectors
from rampline.plans import metrics
from tests.support.tables import (
    SHOP_SCOPE,
    at,
    collect_dicts,
    frame,
    read_records,
    rows,
    sample,
)

INF, NAN = float("inf"), float("nan")
VECTOR_SCHEMA = "pod string, tick_ts timestamp, value double"


def evaluate_expression(spark, dtype: str, values: list, expression) -> list:
    df = frame(spark, f"x {dtype}", [(value,) for value in values])
    return [row["y"] for row in collect_dicts(df.select(expression.alias("y")))]


def make_vector(spark, *values: tuple):
    return frame(spark, VECTOR_SCHEMA, [(pod, at(0), value) for pod, value in values])


def test_rounding_and_clamping(spark):
    values, x = [2.5, -2.5, 1e300, None], col("x")
    assert evaluate_expression(spark, "double", values, numbers.round_half_up(x)) == [
        3,
        -2,
        1e300,
        None,
    ]
    assert evaluate_expression(spark, "double", values, numbers.clamp_min(x, 1)) == [
        2.5,
        1,
        1e300,
        None,
    ]
    assert evaluate_expression(
        spark, "double", [4, 0], numbers.apply_arithmetic(100, "/", x)
    ) == [25, None]


@pytest.mark.parametrize("scale", [1e-20, 1, 1e20])
def test_equal_means_are_bitwise_identical_at_any_scale(spark, scale):
    values = [("mixed", 0.1, 1), ("mixed", 0.2, 1), ("mixed", 0.3, 1)]
    values += [("wide", 0.05, 2), ("wide", 0.5, 1)]
    df = frame(
        spark, "g string, x double, n int", [(g, x * scale, n) for g, x, n in values]
    )
    (_, mixed_mean), (_, wide_mean) = rows(
        df.groupBy("g").agg(numbers.deterministic_mean("x", "n"))
    )
    assert mixed_mean == wide_mean == pytest.approx(0.2 * scale, rel=1e-12, abs=0)


def test_label_functions(spark):
    dtype = "map<string,string>"
    joined = labels.label_join("x", "to", "", ["a", "b"])
    assert evaluate_expression(
        spark, dtype, [{"a": "1", "b": "2", "to": "old"}, {"to": "old"}], joined
    ) == [
        {"a": "1", "b": "2", "to": "12"},
        {},
    ]
    attributes = [{"a_b": "kept", "a-b": "lost", "http.status": "200"}]
    assert evaluate_expression(
        spark, dtype, attributes, labels.sanitize_label_names("x")
    ) == [{"a_b": "kept", "http_status": "200"}]
    legend = labels.fill_template(
        "{{ pod }}/{{.node}} {x}", lambda name: col("x")[name]
    )
    assert evaluate_expression(spark, dtype, [{"pod": "{{node}}"}], legend) == [
        "{{node}}/ {x}"
    ]


def test_deployment_name_extraction_and_series_name_uniqueness(spark):
    pods = ["shop-be-7d9f-x1", "a-b", "--"]
    assert evaluate_expression(
        spark, "string", pods, labels.extract_deployment_name("x")
    ) == ["shop-be", "", ""]
    parts = [["a | b", "c"], ["a", "b | c"], ["a \\", "b"], ["a \\| b", ""]]
    names = evaluate_expression(
        spark,
        "array<string>",
        parts,
        labels.build_series_name(col("x")[0], col("x")[1]),
    )
    assert len(set(names)) == len(parts)


def test_filter_by_value_excludes_nan(spark):
    filtered = vectors.filter_by_value(
        make_vector(spark, ("a", 81), ("b", 80), ("c", NAN)), ">", 80
    )
    assert rows(filtered, "pod", "value") == [("a", 81)]


def test_combine_series_matches_one_to_one(spark):
    left = make_vector(spark, ("a", 6), ("b", 1), ("only left", 1))
    ratio = vectors.combine_series(
        left, "/", make_vector(spark, ("a", 3), ("b", 0)), ["pod"]
    )
    assert rows(ratio, "pod", "value") == [("a", 2), ("b", None)]
    with pytest.raises(SparkRuntimeException, match="several series match"):
        vectors.combine_series(
            left, "+", make_vector(spark, ("a", 1), ("a", 2)), ["pod"]
        ).collect()


def test_histogram_quantiles(spark):
    histograms = {
        "inside": {0.128: 50, 0.256: 90, 0.512: 100, INF: 100},
        "beyond": {4.1: 90, INF: 100},
        "first": {2.0: 10, 3.0: 4, INF: 9},
        "empty": {1.0: 0, INF: 0},
        "open": {1.0: 5, 2.0: 9},
        "alone": {INF: 5},
    }
    records = [
        (name, at(0), *bucket) for name, h in histograms.items() for bucket in h.items()
    ]
    buckets = frame(
        spark, "name string, tick_ts timestamp, le double, observations double", records
    )
    actual = dict(
        rows(vectors.histogram_quantiles(buckets, ["name"], p95=0.95), "name", "p95")
    )
    undefined = dict.fromkeys(["empty", "open", "alone"])
    assert actual == {
        "inside": pytest.approx(0.384),
        "beyond": 4.1,
        "first": 1.9,
        **undefined,
    }


def test_full_outer_join_grouping_and_column_organization(spark):
    left = frame(spark, "key string, a int", [("x", 1), ("y", 5)])
    right = frame(spark, "key string, b int", [("y", 7), ("z", 7)])
    joined = frames.full_outer_join_all([left, right], ["key"])
    assert rows(joined) == [("x", 1, None), ("y", 5, 7), ("z", None, 7)]
    summary = frames.group_table(joined, [], spread=("range", "a"), mean=("mean", "a"))
    assert rows(summary) == [(4, 3)]
    assert rows(frames.group_table(joined, ["b"])) == [(None,), (7,)]
    organized = frames.organize_columns(joined, ["a"], {"b": "calls"}, ["calls"])
    assert organized.columns == ["calls", "key"]


def test_tag_patterns_are_not_anchored_and_global_tags_do_not_overwrite(spark):
    records = [
        {
            "measurement": "cpu",
            "tags": {"host": host, "zone": "own"},
            "field_values": {},
        }
        for host in ("web-1", "my-web", "db")
    ]
    selected = points.select_points(
        frame(spark, "agent_points", records), ["cpu"], {"host": "web"}
    )
    transformed = points.transform_points(
        selected, global_tags={"zone": "eu", "team": "core"}
    )
    assert [row["tags"] for row in collect_dicts(transformed)] == [
        {"host": host, "zone": "own", "team": "core"} for host in ("web-1", "my-web")
    ]


def test_label_values_in_descending_order(spark):
    samples = frame(
        spark, "metric_samples", [sample(0, 1, pod=pod) for pod in ("a", "b", "b", "")]
    )
    values = inventory.get_label_values(
        {"samples": inventory.extract_label_pairs(samples)}, descending=True
    )
    assert rows(values.drop(*SHOP_SCOPE, "source")) == [
        ("pod", "a", 2),
        ("pod", "b", 1),
        ("service", "web", 1),
    ]


def test_cardinality_estimates_are_close_to_exact_counts(spark, data_dir):
    distinct_values = {}
    tables = [("samples", "metric_samples", "metric", "labels")]
    tables.append(("points", "agent_points", "measurement", "tags"))
    for source, table, name_column, label_column in tables:
        for row in read_records(data_dir, table):
            label_pairs = frozenset(
                pair for pair in row[label_column].items() if pair[1]
            )
            scope = [row.get(column) or "" for column in (*SHOP_SCOPE, "service")]
            distinct_values.setdefault((source, "series", row[name_column]), set()).add(
                (*scope, label_pairs)
            )
            for label, value in label_pairs:
                distinct_values.setdefault((source, "values", label), set()).add(value)
    actual = rows(metrics.series_cardinality(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(distinct_values)
    for *key, estimate, limit_ratio in actual:
        assert estimate == pytest.approx(
            len(distinct_values[tuple(key)]), rel=0.05, abs=2
        )
        assert limit_ratio == estimate / inventory.CARDINALITY_LIMITS[key[1]]
