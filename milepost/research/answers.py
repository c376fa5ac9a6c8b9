"""Decode, store and audit structured answers from raw model responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from milepost.frames import ensure_min_partitions, union_by_name
from milepost.functions import json_text
from milepost.functions.json_text import STRING_TAG, tag_strings, untagged
from milepost.functions.values import any_of, bind, pushdown_barrier, present
from milepost.operators.ranks import with_ranks
from milepost.registry import query
from milepost.sources.scratch import materialize, create_scratch_folder
from milepost.sources.tables import read_table
from milepost.sources.versioned import VersionedTable

STATUS_OK = "ok"

# Answer schema: string fields, followed by string array fields.
TEXT_FIELDS = ("topic", "summary")
LIST_FIELDS = ("sources", "tools_used")
ANSWER_FIELDS = (*TEXT_FIELDS, *LIST_FIELDS)

_WHITESPACE = " \t\n\r\f\v"
_CODE_FENCE_PATTERN = r"(?s)\A```(?:json)?(.*)```\z"


def first_output_text(response: Column) -> Column:
    """Extract the string at ``output[0].text`` of a JSON object, or null. Later items are ignored."""
    output_key = f"{STRING_TAG}output"
    text_key = f"{STRING_TAG}text"
    items = json_text.parse_single_object(
        tag_strings(response), {output_key: ArrayType(StringType())}
    )[output_key]
    return bind(
        json_text.parse_leading_object(get(items, 0), {text_key: StringType()})[
            text_key
        ],
        untagged,
    )


def decode_answers(rows: DataFrame, answer_text: Column) -> DataFrame:
    """Add ``answer_text``, its validation ``status`` and, for ``ok`` rows, the typed answer fields.

    The other statuses are ``no_text``, ``not_json`` and ``bad_fields``. Each entry in ``faults``
    has an ``error_path``, such as ``sources.2``, and a ``problem``. Models often wrap JSON in a
    code fence, so an enclosing fence is stripped. Malformed model output never fails the job.
    """

    def parse_answer(tagged: Column) -> Column:
        schema = {STRING_TAG + name: StringType() for name in ANSWER_FIELDS}
        return bind(
            json_text.parse_single_object(tagged, schema),
            lambda fields: _sent(tagged, fields),
        )

    trimmed = btrim("answer_text", lit(_WHITESPACE))
    unfenced = when(
        trimmed.startswith("```"), regexp_replace(trimmed, _CODE_FENCE_PATTERN, "$1")
    )
    parsed = col("_sent")
    parse_error = when(isnull("answer_text"), "no_text").when(
        parsed.isNull(), "not_json"
    )
    errors = when(
        parse_error.isNotNull(), array(_validation_error(lit("$"), parse_error))
    )
    decoded = (
        rows.withColumn("answer_text", pushdown_barrier(answer_text))
        .withColumn(
            "_sent",
            pushdown_barrier(
                bind(tag_strings(unfenced.otherwise(trimmed)), parse_answer)
            ),
        )
        .withColumn("faults", errors.otherwise(_field_errors(parsed)))
    )

    is_ok = size("faults") == 0
    values = {name: untagged(parsed[name]) for name in TEXT_FIELDS}
    values |= {name: transform(parsed[name], untagged) for name in LIST_FIELDS}
    return decoded.select(
        *rows.columns,
        parse_error.when(is_ok, STATUS_OK).otherwise("bad_fields").alias("status"),
        "answer_text",
        *(when(is_ok, value).alias(name) for name, value in values.items()),
        "faults",
    )


def _sent(tagged: Column, values: Column) -> Column:
    """Build the answer struct, parsing lists as arrays. If any field is null, ``names`` lists the JSON keys."""
    texts = [values[STRING_TAG + name].alias(name) for name in TEXT_FIELDS]
    lists = [
        from_json(values[STRING_TAG + name], "array<string>").alias(name)
        for name in LIST_FIELDS
    ]
    has_null = any_of(values[STRING_TAG + name].isNull() for name in ANSWER_FIELDS)
    keys = when(has_null, map_keys(from_json(tagged, "map<string, string>")))
    return when(values.isNotNull(), struct(*texts, *lists, keys.alias("names")))


def _validation_error(path: Column, problem: Column) -> Column:
    return struct(path.alias("error_path"), problem.alias("problem"))


def _field_errors(parsed: Column) -> Column:
    def validate_string(value: Column) -> Column:
        return when(value.isNull() | ~value.startswith(STRING_TAG), "not_string")

    def validate_field(name: str) -> Column:
        value = parsed[name]
        type_error = (
            validate_string(value)
            if name in TEXT_FIELDS
            else when(value.isNull(), "not_list")
        )
        is_missing = ~array_contains(parsed["names"], STRING_TAG + name)
        return _validation_error(
            lit(name), when(is_missing, "missing").otherwise(type_error)
        )

    def validate_items(name: str) -> Column:
        def validate_item(item: Column, index: Column) -> Column:
            return _validation_error(
                concat_ws(".", lit(name), index), validate_string(item)
            )

        return transform(coalesce(parsed[name], array()), validate_item)

    checks = concat(
        array(*map(validate_field, ANSWER_FIELDS)), *map(validate_items, LIST_FIELDS)
    )
    return F.filter(checks, lambda check: check["problem"].isNotNull())


def decode_responses(runs: DataFrame) -> DataFrame:
    """Apply ``decode_answers`` to rows of ``run_id`` and ``raw_response``."""
    responses = ensure_min_partitions(runs.select("run_id", "raw_response"))
    return decode_answers(responses, first_output_text(col("raw_response")))


def store_answers(decoded: DataFrame, root: str) -> DataFrame:
    """Write the ``ok`` rows to ``root/answers`` and the rest to ``root/errors``; return their union.

    Only errors retain ``faults`` and ``raw_response``, and only answers retain the answer fields.
    """
    is_ok = col("status") == STATUS_OK
    decoded = materialize(
        decoded.withColumn("raw_response", when(~is_ok, col("raw_response"))), "answers"
    )
    outputs = {
        "answers": decoded.filter(is_ok).drop("faults", "raw_response"),
        "errors": decoded.filter(~is_ok).drop(*ANSWER_FIELDS),
    }
    stored = []
    for name, df in outputs.items():
        table = VersionedTable(df.sparkSession, f"{root}/{name}", df.schema)
        table.replace(df)
        stored.append(table.read())
    return union_by_name(stored)


def _read_valid_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode_responses(read_table(spark, data_dir, "agent_runs"))
    return decoded.filter(col("status") == STATUS_OK)


@query
def decode_research_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw model responses into typed answers, quarantining failures with their reason."""
    decoded = decode_responses(read_table(spark, data_dir, "agent_runs"))
    return store_answers(decoded, create_scratch_folder(spark, "answers")).drop(
        "faults", "raw_response"
    )


@query
def explain_answer_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors of each rejected response, with their field path and reason."""
    root = create_scratch_folder(spark, "answers")
    store_answers(decode_responses(read_table(spark, data_dir, "agent_runs")), root)
    return read_table(spark, root, "errors").select("run_id", inline("faults"))


@query
def tool_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tools that answers claim to have used with those their runs actually called."""
    answers = materialize(
        _read_valid_answers(spark, data_dir).select("run_id", "tools_used"), "claims"
    )
    claims = answers.select(
        "run_id", explode(array_distinct("tools_used")).alias("tool_name")
    )
    calls = (
        read_table(spark, data_dir, "agent_turns")
        .filter((col("speaker") == "ai") & present("tool_name"))
        .select("run_id", "tool_name")
        .distinct()
        .join(answers.select("run_id"), "run_id")
    )
    is_claimed = isnotnull("claim")
    is_called = isnotnull("call")
    return (
        claims.withColumn("claim", lit(True))
        .join(calls.withColumn("call", lit(True)), ["run_id", "tool_name"], "full")
        .groupBy("tool_name")
        .agg(
            count_if(is_claimed).alias("runs_claiming"),
            count_if(is_called).alias("runs_calling"),
            count_if(~is_called).alias("claimed_only"),
            count_if(~is_claimed).alias("called_only"),
        )
    )


@query
def cited_source_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cited sources by the number of runs citing them, with the matching article ID if any."""
    citations = (
        _read_valid_answers(spark, data_dir)
        .select(explode(array_distinct("sources")).alias("cited_source"))
        .groupBy("cited_source")
        .agg(count("*").alias("citing_runs"))
    )
    article_lookup = (
        read_table(spark, data_dir, "articles")
        .groupBy(col("url").alias("cited_source"))
        .agg(F.min("article_id").alias("article_id"))
    )
    sources = citations.join(article_lookup, "cited_source", "left")
    return with_ranks(sources, [], "citing_runs").selectExpr(
        "cited_source",
        "citing_runs",
        "CAST(dense_rank AS INT) AS source_rank",
        "article_id",
    )
