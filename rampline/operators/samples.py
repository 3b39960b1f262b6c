"""Select and clean scraped metric samples.

Matchers are plain predicates on a label map, so they also apply to log entries and agent tags.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rampline.functions.labels import label
from rampline.functions.patterns import is_full_match
from rampline.operators.chunks import Series

# Raw samples, or pre-packed samples that let multiple selections share one scan.
Samples = DataFrame | Series

# By convention, these suffixes mark counters, which are monotonic until their process restarts.
COUNTER_SUFFIXES = ("_total", "_count", "_sum", "_bucket")


def is_counter() -> Column:
    """Check whether a sample's metric is a counter. All other metrics are treated as gauges."""
    return reduce(or_, [col("metric").endswith(suffix) for suffix in COUNTER_SUFFIXES])


def label_matches(name: str, pattern: str, labels: str = "labels") -> Column:
    """Check whether ``pattern`` fully matches a label value. A missing label is treated as ''."""
    return is_full_match(label(name, labels), f"(?s:{pattern})")


def label_in(
    name: str,
    values: Iterable[str] | None,
    by_prefix: bool = False,
    labels: str = "labels",
) -> Column:
    """Build a label predicate for a multi-value dashboard variable. ``None`` selects "All"."""
    if values is None:
        return lit(True)
    label_value = label(name, labels)
    if by_prefix:
        return reduce(
            or_, [label_value.startswith(value) for value in values], lit(False)
        )
    return label_value.isin(list(values))


def selector(metrics: str | Iterable[str], *matchers: Column) -> Column:
    """Build a predicate for samples of the given ``metrics`` that satisfy all ``matchers``."""
    metric_names = [metrics] if isinstance(metrics, str) else list(metrics)
    return reduce(and_, matchers, col("metric").isin(metric_names))


def filter_series(
    samples: Samples, condition: Column, labels: Sequence[str] = ()
) -> Series:
    """Filter series by ``condition`` and extract ``labels`` as columns, using '' if missing.

    On raw samples, a condition on metric, scope or service is pushed down to the scan.
    """
    filtered = samples.where(condition)
    series = filtered if isinstance(filtered, Series) else Series.of(filtered)
    return series.deriving(**{name: label(name) for name in labels})


def select_series(
    samples: Samples,
    metrics: str | Iterable[str],
    *matchers: Column,
    labels: Sequence[str] = (),
) -> Series:
    """Select the series of ``metrics`` that satisfy all ``matchers``; see ``filter_series``."""
    return filter_series(samples, selector(metrics, *matchers), labels)
