"""Find the licenses that documents name or quote, with built-in functions alone.

A text is reduced to its words, so that case, punctuation, comment marks and line breaks cannot
hide a notice. One set intersection finds which keywords of ``license_rules`` it has, and only
the rules of those keywords are run. So most texts meet no rule at all, and nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from milepost.functions.values import bind
from milepost.llm.columns import with_temp_column, text_or_empty, expand_struct
from milepost.llm.license_rules import RULES, Rule
from milepost.llm.spans import find_matches_with_offsets, running, expand_char_class

_WORD_PATTERN = f"[^{expand_char_class('^a-z0-9')}]+"
_RULE_SCHEMA = "rule: int, label: string, confidence: double, keywords: array<string>, pattern: string"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add each text's ``n_words``, ``detections``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z in lower
    case. A detection has the ``start`` and exclusive ``end`` of its words, the position of its
    ``rule`` in ``rules``, and that rule's ``label`` and ``confidence``. It is ``suppressed`` if it
    lies within another, or on the same words as one of an earlier rule. Of the rest, one that
    overlaps a detection of an earlier rule is suppressed too. ``labels`` are the distinct, sorted
    labels that remain, and ``score`` is their highest confidence.

    A null or empty text has no words, no labels and the score 0. Copies get equal results.
    """
    lowered = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)
    rows, gated = with_temp_column(
        docs, "gated", bind(words, lambda words: _prefilter_rules(words, rules))
    )
    detections = transform(
        gated["rules"], lambda rule: _match_rule(gated["spaced"], rule)
    )
    rows, detections = with_temp_column(
        rows, "detections", sort_array(flatten(detections))
    )
    rows, detections = with_temp_column(rows, "nested", _suppress_contained(detections))
    rows, judged = with_temp_column(
        rows, "judged", _suppress_overlapping(detections, size(gated["rules"]))
    )

    labelled = F.filter(
        judged, lambda each: ~each["suppressed"] & each["label"].isNotNull()
    )
    result = struct(
        gated["n_words"].cast("long").alias("n_words"),
        transform(judged, lambda each: each.dropFields("shortness")).alias(
            "detections"
        ),
        sort_array(array_distinct(labelled["label"])).alias("labels"),
        coalesce(array_max(labelled["confidence"]), lit(0.0)).alias("score"),
    )
    return expand_struct(rows, result, docs.columns)


def _prefilter_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """The rules whose keywords a text has and, if any, its words with a blank before each."""
    table = [
        {**vars(rule), "rule": number, "pattern": f" (?:{rule.pattern})(?= )"}
        for number, rule in enumerate(rules)
    ]
    # Each is one constant in the plan, however many rules there are.
    all_rules = from_json(lit(json.dumps(table)), f"array<struct<{_RULE_SCHEMA}>>")
    keywords = split(
        lit(" ".join(sorted({k for rule in rules for k in rule.keywords}))), " "
    )

    def of_keywords(present: Column) -> Column:
        def is_called_for(rule: Column) -> Column:
            return exists(
                present, lambda keyword: array_contains(rule["keywords"], keyword)
            )

        has_any = size(present) > 0
        spaced = concat(lit(" "), concat_ws(" ", words), lit(" "))
        return struct(
            size(words).alias("n_words"),
            when(has_any, F.filter(all_rules, is_called_for))
            .otherwise(array())
            .alias("rules"),
            when(has_any, spaced).alias("spaced"),
        )

    return bind(array_intersect(words, keywords), of_keywords)


def _match_rule(spaced: Column, rule: Column) -> Column:
    """A rule's matches, with fields that sort by start, then longest first, then by rule."""

    def n_words(piece: Column) -> Column:
        return octet_length(piece) - octet_length(replace(piece, lit(" ")))

    def detection(match: Column) -> Column:
        return struct(
            (match["end"] - n_words(match["text"])).alias("start"),
            (-match["end"]).alias("shortness"),
            rule["rule"].alias("rule"),
            match["end"].alias("end"),
            rule["label"].alias("label"),
            rule["confidence"].alias("confidence"),
        )

    return transform(
        find_matches_with_offsets(spaced, rule["pattern"], end=n_words), detection
    )


def _suppress_contained(detections: Column) -> Column:
    """In sorted order, a detection lies within another if an earlier one reaches as far."""

    def given(reach: Column) -> Column:
        def judge(detection: Column, index: Column) -> Column:
            is_inside = coalesce(get(reach, index - 1) >= detection["end"], lit(False))
            return detection.withField("suppressed", is_inside)

        return transform(detections, judge)

    return bind(running(detections["end"], greatest), given)


def _suppress_overlapping(detections: Column, n_rules: Column) -> Column:
    """A rule's matches do not overlap, so an outermost one meets at most ``n_rules`` each way."""

    def among(outermost: Column) -> Column:
        def judge(own: Column, index: Column) -> Column:
            def outranks(other: Column) -> Column:
                overlaps = (other["start"] < own["end"]) & (own["start"] < other["end"])
                return overlaps & (other["rule"] < own["rule"])

            nearby = F.slice(
                outermost, greatest(index + 1 - n_rules, lit(1)), 2 * n_rules + 1
            )
            return own.withField("suppressed", exists(nearby, outranks))

        return transform(outermost, judge)

    judged = bind(F.filter(detections, lambda each: ~each["suppressed"]), among)
    return sort_array(
        concat(judged, F.filter(detections, lambda each: each["suppressed"]))
    )
