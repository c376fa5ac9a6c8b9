"""Tests for secret detection and redaction. All passwords and keys here are fake."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from milepost.llm import randomness
from milepost.llm.queries import document_secrets
from milepost.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_extra_columns,
)
from tests.support import assert_same_rows, frame, get_physical_plan

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
BASELINE_RULES = {
    "assign": (
        rf"(?ai:{SECRET_NAME_PATTERN})[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}
HEX_SECRET = hashlib.sha256(b"made up").hexdigest()[:32]


def key(seed: int, encoding: str, length: int) -> str:
    return "".join(
        random.Random(seed).choices(randomness.ENCODINGS[encoding], k=length)
    )


def baseline_spans(text: str, group: int = 0) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start(group)}:{match.end()}")
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            BASELINE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def find_random_secrets(spark, texts) -> list[list[dict]]:
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts)))
    return [
        [secret for secret in row["secrets"] if secret["kind"] == "random"]
        for row in rows
    ]


def test_query_matches_regex_baseline(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "ToKen",
        "api_key",
        "ſecret",
        " ",
        "=",
        ": '",
        '"',
        "AKIA",
        "ABCD123",
        HEX_SECRET[:8],
        "🙂é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=40)) for _ in range(500)),
        'token=token = "abcdefghijklmnop"',
        f"{HEX_SECRET[:15]} {HEX_SECRET[:16]} AKIA{'A' * 13} AKIA{'A' * 14} passwd:{'x' * 11} passwd:{'x' * 12}",
        LONG_TEXT + f'é token = "{HEX_SECRET}"\n' * 3000 + key(0, "base64", 200_000),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts, collect_sorted_by_id(document_secrets(spark, str(tmp_path))), strict=True
    ):
        spans = baseline_spans(text or "")
        for column, expected in {
            "spans": spans,
            "value_spans": baseline_spans(text or "", 1),
        }.items():
            assert [
                s for s in row[column].split(",") if s and "random" not in s
            ] == expected
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        counts = Counter(span.partition(":")[0] for span in spans)
        assert [row[f"n_{kind}"] for kind in BASELINE_RULES] == [
            counts[kind] for kind in BASELINE_RULES
        ]


def test_randomness_statistics_match_reference_formulas(spark):
    ((finding,),) = find_random_secrets(spark, [f"é {HEX_SECRET}."])
    digits = [int(digit, 16) for digit in HEX_SECRET]
    n = len(HEX_SECRET)
    chi_squared = sum(
        (digits.count(digit) - n / 16) ** 2 / (n / 16) for digit in range(16)
    )
    transitions = sum((a < 8) != (b < 8) for a, b in pairwise(digits))
    covariance = sum((a - 7.5) * (b - 7.5) for a, b in pairwise(digits)) / (n - 1)
    assert (finding["start"], finding["end"], finding["tests"]["encoding"]) == (
        2,
        34,
        "hex",
    )
    assert [
        finding["tests"][name] for name in randomness.TEST_STATISTICS
    ] == pytest.approx(
        [
            ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / (2 / 135) ** 0.5,
            (transitions - (n - 1) / 2) / ((n - 1) / 4) ** 0.5,
            covariance / (255 / 12) * (n - 1) ** 0.5,
        ]
    )


def test_detects_random_keys_in_every_encoding(spark):
    cases = [
        (encoding, seed) for encoding in randomness.ENCODINGS for seed in range(100)
    ]
    results = find_random_secrets(
        spark, [f"use {key(seed, name, 40)} here" for name, seed in cases]
    )
    missed = Counter(
        encoding for (encoding, _), findings in zip(cases, results) if not findings
    )
    assert max(missed.values(), default=0) <= 5


def test_identifiers_paths_and_patterns_are_not_flagged(spark):
    non_secrets = [
        "AbstractSingletonProxyFactoryBean getUserByIdAndNameOrEmail XMLHttpRequestEventTarget",
        "Donaudampfschifffahrtsgesellschaft MAXIMUM_NUMBER_OF_RETRIES_PER_HOST",
        "/usr/local/lib/python3/site-packages 2025/03/17/ten-ways-to-cook-rice-2",
        "31415926535897932384626433832795 ------------------------------ a1a1a1a1a1a1a1a1a1a1a1a1",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "0123456789abcdef0123456789abcdef",
    ]
    assert not any(find_random_secrets(spark, " ".join(non_secrets).split()))


def test_benjamini_hochberg_cutoff(spark):
    p_values = [[0.04, 0.001, 0.03, 0.5], [0.03, 0.04], [0.04, 1.0], []]
    df = frame(spark, "doc_id int, p array<double>", enumerate(p_values))
    cutoffs_df = df.select(
        "doc_id", randomness.benjamini_hochberg_cutoff(col("p"), 0.05)
    )
    assert_same_rows(cutoffs_df, enumerate([0.001, 0.04, None, None]))


def test_redaction_replaces_only_secret_values(spark):
    cases = {
        None: None,
        "": "",
        "nothing é here": "nothing é here",
        HEX_SECRET: "[REDACTED]",
        f'🙂 token = "{HEX_SECRET}" é {key(1, "base62", 40)}!': '🙂 token = "[REDACTED]" é [REDACTED]!',
        f"PASSWORD: x{HEX_SECRET}.{HEX_SECRET} end": "PASSWORD: [REDACTED] end",
        f"é {HEX_SECRET}" * 5000: "é [REDACTED]" * 5000,
    }
    rows = [(None, text, -1) for text in cases] * 2
    docs_df = frame(spark, "doc_id long, text string, n_chars long", rows)
    docs_df = with_extra_columns(docs_df, "spans", "secrets")
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (new, -1 if new == old else len(new), "extra") for old, new in cases.items()
    ]
    assert_same_rows(redacted_df.select("text", "n_chars", "secrets"), expected * 2)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(redacted_df))


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
