"""Detect credentials and classify them by prevalence in the corpus. No Python runs on executors.

An example key from documentation appears under many owners, while a leaked key is confined to its
owner, however often that owner repeats it. Candidates are therefore counted by distinct
repositories and owners across the corpus. Only their SHA-256 hashes are stored, shuffled or
returned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rampline.llm.corpus import doc_key, sanitize_text
from rampline.llm.spans import apply_edits, find_matches, add_match_offsets
from rampline.operators.skew import lookup
from rampline.scratch import materialize_to_table


@dataclass(frozen=True)
class Detector:
    """A regex rule that extracts capture ``group`` as a candidate secret.

    The group must extend to the end of the match and have at least ``min_chars`` characters.
    Candidates from a ``base`` detector are always reported; others are reported only if live. With
    ``needs_context``, a value is live only if ``CONTEXT_PATTERN`` captures it somewhere in the
    corpus.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    base: bool = False
    needs_context: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
        base=True,
        needs_context=True,
    ),
    Detector("access", "AKIA[A-Z0-9]+", min_chars=20, base=True),
    Detector("hex", "[0-9a-f]{24,}", base=True, needs_context=True),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    Detector(
        "private_key", r"PRIVATE KEY-----\s*+([\w+/=\s\\]{32,}+)(?=-----END)", group=1
    ),
    # Long mixed-case strings with digits, the format of most service tokens.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
    ),
)
PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|x{5}|123456|abcdef"
MIN_DISTINCT_CHARS = 5

# Matches a value following a credential keyword. An unquoted value must contain a digit, switch
# case repeatedly or be long, and must not look like code (attribute access, call or subscript).
CONTEXT_PATTERN = (
    r"""(?i:password|passwd|secret|token|key|credential|bearer)["']?\x20*+(?:[:=]|is\b)?\x20*+"""
    r"""(?:["']|(?![a-z_]++\.[A-Za-z_])"""
    r"(?=[A-Za-z+/_.=-]*+\d|(?:[a-z]*+[A-Z]++){4}|[A-Za-z+/]{20}))"
    r"([A-Za-z0-9+/_.=-]{6,}+)(?![(\[])"
)


@dataclass(frozen=True)
class OwnershipRules:
    """Document ownership columns and the thresholds for classifying a value as a copied example.

    ``owner`` and ``repository`` are column names. Repositories are scoped by owner, and all null
    owners count as one owner, so missing metadata never makes a credential look harmless.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def _extract_candidates(detector: Detector) -> Column:
    def to_hashed_candidate(match: Column) -> Column:
        value = match["value"]
        has_char_diversity = (
            size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARS
        )
        return (
            match.withField("kind", lit(detector.kind))
            .withField("base", lit(detector.base))
            .withField("needs_context", lit(detector.needs_context))
            .withField("long_enough", match["chars"] >= detector.min_chars)
            .withField(
                "plausible", has_char_diversity & ~value.rlike(PLACEHOLDER_PATTERN)
            )
            .withField("value_sha256", sha2(value, 256))
            .dropFields("value")
        )

    matches = find_matches(col("text"), lit(detector.pattern), detector.group)
    return transform(matches, to_hashed_candidate)


def _scan_documents(
    docs: DataFrame, ownership: OwnershipRules, detectors: Sequence[Detector]
) -> DataFrame:
    """Return doc, owner, repository, candidates and hashed ``CONTEXT_PATTERN`` values for each row.

    This is the scan's only pass over the text.
    """
    texts = docs.select(
        doc_key(),
        col(ownership.owner).cast("string").alias("owner"),
        col(ownership.repository).cast("string").alias("repository"),
        sanitize_text().alias("text"),
    )
    candidates = concat(*[_extract_candidates(detector) for detector in detectors])
    context_values = when(
        size("candidates") > 0, regexp_extract_all("text", lit(CONTEXT_PATTERN), 1)
    )
    variants = flatten(
        transform(context_values, lambda x: array(x, rtrim(x, lit("."))))
    )
    context_hashes = transform(array_distinct(variants), lambda x: sha2(x, 256))
    scanned = texts.withColumn("candidates", candidates).withColumn(
        "in_context", context_hashes
    )
    return materialize_to_table(scanned.drop("text"))


def _classify_candidates(scanned: DataFrame, ownership: OwnershipRules) -> DataFrame:
    """Return one row per candidate with its offsets, owner and repository counts, and verdict."""
    matches = scanned.select("doc", "owner", "repository", inline("candidates"))
    context_hashes = scanned.selectExpr(
        "explode(in_context) AS value_sha256", "true AS has_context"
    )
    value_stats = (
        matches.where("long_enough")
        .select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
        .join(context_hashes.distinct(), "value_sha256", "left")
    )
    spans = add_match_offsets(
        matches.drop("owner", "repository").distinct(), "doc", "kind"
    )
    is_widespread = (col("n_owners") >= ownership.example_owners) & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        when(~col("plausible") & ~is_widespread, "placeholder")
        .when(col("needs_context") & col("has_context").isNull(), "unconfirmed")
        .when(is_widespread, "example")
        .otherwise("live")
    )
    candidates = lookup(
        materialize_to_table(spans.where("long_enough")),
        value_stats,
        ["value_sha256"],
        spread_by="doc",
    )
    return candidates.withColumn("verdict", verdict)


def _filter_reportable(classified: DataFrame) -> DataFrame:
    return classified.where(col("base") | (col("verdict") == "live"))


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipRules = OwnershipRules(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return doc_id and the secret ``findings``, sorted by offset, for each row of ``docs``.

    A finding has start and end (code points, end exclusive), kind, base, verdict, n_repositories,
    n_owners and value_sha256. The verdict is ``placeholder`` for a rare, obviously fake value,
    ``unconfirmed`` for one missing its required context (code, a commit hash, a long number),
    ``example`` for a widely copied one, and ``live`` otherwise. Null and empty texts have no
    findings. Duplicate rows are preserved but do not increase a value's counts. Empty input
    produces empty output. Each text is scanned in a single task, however long it is. Other columns
    are ignored.

    Start and end delimit the value. The full match, including any prefix such as ``token = ``,
    begins at the finding's ``match_start``.
    """
    scanned = _scan_documents(docs, ownership, detectors)
    stats_cols = ("n_repositories", "n_owners", "value_sha256")
    finding = struct(
        "start", "end", "kind", "base", "verdict", *stats_cols, "match_start"
    )
    findings_by_doc = (
        _filter_reportable(_classify_candidates(scanned, ownership))
        .groupBy("doc")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    return scanned.join(findings_by_doc, "doc", "left").select(
        "doc.doc_id", coalesce("findings", array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipRules = OwnershipRules(),
    detectors: Sequence[Detector] = DETECTORS,
    only_live: bool = False,
) -> DataFrame:
    """Replace the ``scan_secrets`` findings in ``docs`` with markers based on their verdicts.

    Live credentials become ``[SECRET]``. Examples and placeholders become ``[EXAMPLE]`` unless
    ``only_live`` is set. Unconfirmed findings are never redacted. Overlapping findings are merged
    into one marker. All rows, other columns and null texts are preserved.
    """
    is_live = col("verdict") == "live"
    classified = _classify_candidates(
        _scan_documents(docs, ownership, detectors), ownership
    )
    findings = _filter_reportable(classified).where(
        is_live if only_live else "verdict != 'unconfirmed'"
    )
    doc_window = Window.partitionBy("doc").orderBy(
        "byte_start", desc("byte_end"), "kind"
    )
    prev_max_end = F.max("byte_end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = col("byte_start") < col("reached")
    edits = (
        findings.withColumn("reached", coalesce(prev_max_end, lit(0)))
        .where(col("byte_end") > col("reached"))
        .select(
            "doc",
            greatest("byte_start", "reached").alias("byte_start"),
            "byte_end",
            when(overlaps, "")
            .when(is_live, "[SECRET]")
            .otherwise("[EXAMPLE]")
            .alias("replacement"),
        )
    )
    return apply_edits(docs, edits).select("row.*")
