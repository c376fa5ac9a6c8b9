"""Find and redact passwords and keys, with built-in functions alone and without a shuffle.

Three patterns find the usual shapes. Keys of any other shape are found by how random they are:
each long run of Base64 characters goes through the tests in ``randomness``, and false-discovery
control over the runs of its document decides which are reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from milepost.functions.values import bind
from milepost.llm import randomness
from milepost.llm.columns import (
    quoted_columns,
    with_temp_column,
    text_or_empty,
    expand_struct,
)
from milepost.llm.spans import find_matches_with_offsets, merged, expand_char_class

SECRET_KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The first two letters of those names. Most places fail this, and then no name is tried.
_PREFIX_LOOKAHEAD = "(?=[APSTapst][AEOPaeop])"


@dataclass(frozen=True)
class SecretRules:
    """The fewest characters that a secret of each kind has, and the levels of the random tests."""

    assign_chars: int = 12
    access_chars: int = 18
    hex_chars: int = 16
    random_chars: int = 20
    significance: float = 0.001
    false_discovery_rate: float = 0.01

    def __post_init__(self) -> None:
        lengths = (
            self.assign_chars,
            self.access_chars,
            self.hex_chars,
            self.random_chars,
        )
        levels = self.significance, self.false_discovery_rate
        if min(lengths) < 5 or not all(0 < level < 1 for level in levels):
            raise ValueError(f"out of range: {self}")


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add the ``secrets`` of each text, by their start and then in the order of ``KINDS``.

    A finding has a ``kind`` and the ``start`` and exclusive ``end`` of its match in code points.
    The secret itself begins at ``value_start``, which in an assignment lies after the name. A
    ``random`` finding has the ``tests`` that it passed. Findings of different kinds may overlap.

    A null or empty text has none. Each row is scanned by itself, so copies get equal findings.
    """
    rows, found = _with_findings(docs, rules)
    secrets = transform(found, lambda finding: finding.dropFields("rank", "byte_end"))
    return expand_struct(rows, struct(secrets.alias("secrets")), docs.columns)


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), placeholder: str = PLACEHOLDER
) -> DataFrame:
    """The same rows and columns, with a placeholder for each secret in ``text``.

    Secrets that overlap get one placeholder. If there is a column ``n_chars``, it follows the
    texts that change. Other texts, nulls too, stay as they are.
    """
    rows, found = _with_findings(docs, rules)

    # Secrets are ASCII. The text is cut as bytes, where a cut need not count from its beginning.
    def in_bytes(finding: Column) -> Column:
        start = finding["byte_end"] - (finding["end"] - finding["value_start"])
        return struct(start.alias("start"), finding["byte_end"].alias("end"))

    rows, spans = with_temp_column(rows, "spans", merged(transform(found, in_bytes)))

    def without_secrets(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        pieces = zip_with(starts, ends, lambda a, b: substring(data, a + 1, b - a))
        return array_join(pieces.cast("array<string>"), placeholder)

    cleaned = when(size(spans) > 0, bind(col("text").cast("binary"), without_secrets))
    rows, cleaned = with_temp_column(rows, "cleaned", cleaned)
    changes = {"text": coalesce(cleaned, "text")}
    if "n_chars" in docs.columns:
        n_chars = length(cleaned).cast(docs.schema["n_chars"].dataType)
        changes["n_chars"] = coalesce(n_chars, "n_chars")
    return rows.withColumns(changes).select(*quoted_columns(docs.columns))


def _with_findings(docs: DataFrame, rules: SecretRules) -> tuple[DataFrame, Column]:
    def matches(pattern: str) -> Column:
        units = {"end": length, "byte_end": octet_length}
        return find_matches_with_offsets(text_or_empty(), lit(pattern), **units)

    # An assignment that is too short still uses up its text, so it is matched and then dropped.
    patterns = {
        "assign": _PREFIX_LOOKAHEAD + _ASSIGNMENT_PATTERN,
        "access": f"AKIA[A-Z0-9]{{{rules.access_chars - len('AKIA')},}}",
        "hex": f"[{expand_char_class('0-9a-f')}]{{{rules.hex_chars},}}",
        "random": f"[{expand_char_class('A-Za-z0-9+/_-')}]{{{rules.random_chars},}}",
    }
    by_kind = (
        transform(matches(pattern), lambda match: _build_finding(kind, match)).alias(
            kind
        )
        for kind, pattern in patterns.items()
    )
    rows, found = with_temp_column(docs, "matches", struct(*by_kind))

    def tested(run: Column) -> Column:
        return run.withField("tests", randomness.run_randomness_tests(run["value"]))

    candidates = F.filter(
        found["random"], lambda run: ~randomness.is_single_word_or_number(run["value"])
    )
    rows, candidates = with_temp_column(
        rows, "candidates", transform(candidates, tested)
    )

    def p_value(run: Column) -> Column:
        return randomness.text_p_value(run["tests"], rules.significance)

    cutoff = bind(
        transform(candidates, p_value),
        lambda p_values: randomness.benjamini_hochberg_cutoff(
            p_values, rules.false_discovery_rate
        ),
    )
    findings = concat(
        F.filter(
            found["assign"], lambda each: length(each["value"]) >= rules.assign_chars
        ),
        found["access"],
        found["hex"],
        bind(
            cutoff,
            lambda cutoff: F.filter(candidates, lambda run: p_value(run) <= cutoff),
        ),
    )
    ordered = sort_array(
        transform(findings, lambda finding: finding.dropFields("value"))
    )
    return with_temp_column(rows, "findings", ordered)


def _build_finding(kind: str, match: Column) -> Column:
    value = (
        regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 1)
        if kind == "assign"
        else match["text"]
    )
    return struct(
        (match["end"] - length(match["text"])).alias("start"),
        lit(SECRET_KINDS.index(kind)).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        (match["end"] - length(value)).alias("value_start"),
        match["byte_end"].alias("byte_end"),
        value.alias("value"),
        lit(None).cast(randomness.TEST_RESULT_SCHEMA).alias("tests"),
    )
