"""Append timestamped notes to research log files and parse them back into a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    split,
    when,
)

from milepost.frames import ensure_min_partitions
from milepost.functions import clock
from milepost.functions.values import present
from milepost.registry import query
from milepost.research.chat import SAVE
from milepost.sources.scratch import materialize, create_scratch_folder
from milepost.sources.tables import read_table

# Note format: marker line, timestamp line, blank line, body, blank line.
NOTE_MARKER = "--- Research Output ---\n"
TIMESTAMP_LABEL = "Timestamp: "
TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"
SEPARATOR = "\n\n"

_TIMESTAMP_LINE_PATTERN = rf"\A{TIMESTAMP_LABEL}[^\n]*+{SEPARATOR}"
_VALID_TIMESTAMP_PATTERN = rf"\A{TIMESTAMP_LABEL}((?!0000)\d{{8}}_\d{{6}}){SEPARATOR}"
_TIMESTAMP_PARTS_PATTERN = r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"


def note(saved_at: Column, body: Column) -> Column:
    """Format ``body`` as a log entry with a UTC timestamp."""
    timestamp = clock.format_utc(saved_at, TIMESTAMP_FORMAT)
    return concat(
        lit(NOTE_MARKER + TIMESTAMP_LABEL),
        timestamp,
        lit(SEPARATOR),
        body,
        lit(SEPARATOR),
    )


def append_notes(notes: DataFrame, log_folder: str) -> None:
    """Append the ``note`` column to the log directory as new UTF-8 files."""
    # Strip each note's final newline, since the writer adds one after every row.
    lines = notes.select(left("note", length("note") - 1))
    lines.write.mode("append").text(log_folder, lineSep="\n")


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """Read a log file or directory with ``parse_notes``, dropping ``note_no``.

    The marker is the record delimiter, so a log of any size is read in parallel, one note per
    record. A first pass detects the files in which most markers end in CRLF.
    """
    path = col("_metadata.file_path")
    after_marker = col("value")
    records = spark.read.text(
        log, lineSep=NOTE_MARKER.rstrip(), recursiveFileLookup=True
    )
    crlf_count, lf_count = (
        count_if(after_marker.startswith(newline)) for newline in ("\r\n", "\n")
    )
    crlf_files = (
        records.groupBy(path)
        .agg((crlf_count > lf_count).alias("is_crlf"))
        .filter("is_crlf")
    )
    # Safe to collect: these paths are a subset of the file listing already held on the driver.
    is_crlf = path.isin([name for name, _ in crlf_files.collect()])

    sections = _read_sections(spark, log, ~is_crlf, NOTE_MARKER)
    sections = sections.union(
        _read_sections(spark, log, is_crlf, NOTE_MARKER.replace("\n", "\r\n"))
    )
    return parse_notes(sections).drop("note_no")


def _read_sections(
    spark: SparkSession, log: str, is_chosen: Column, marker: str
) -> DataFrame:
    """Split the selected log files before each marker into rows of ``file_path`` and ``file_text``."""
    records = spark.read.text(log, lineSep=marker, recursiveFileLookup=True).filter(
        is_chosen
    )
    records = records.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("piece"),
        "value",
    )
    split_window = Window.partitionBy("file_path", "file_block_start").orderBy("piece")
    is_file_start = (col("file_block_start") == 0) & (
        row_number().over(split_window) == 1
    )
    text = concat(when(is_file_start, "").otherwise(marker), "value")
    return records.select("file_path", text.alias("file_text"))


def parse_notes(files: DataFrame) -> DataFrame:
    """Parse ``file_text`` into one row per note, keeping truncated notes and those with invalid timestamps."""
    sections = split(replace("file_text", lit("\r\n"), lit("\n")), NOTE_MARKER)
    timestamp = regexp_extract("note", _VALID_TIMESTAMP_PATTERN, 1)
    saved_at = regexp_replace(
        timestamp, _TIMESTAMP_PARTS_PATTERN, "$1-$2-$3T$4:$5:$6Z"
    ).try_cast("timestamp")
    content = regexp_replace("note", _TIMESTAMP_LINE_PATTERN, "")
    is_complete = content.endswith(SEPARATOR)
    body = when(is_complete, left(content, length(content) - len(SEPARATOR))).otherwise(
        content
    )
    return (
        files.select("file_path", posexplode(sections).alias("note_no", "note"))
        .filter("note_no > 0")
        .select(
            "file_path",
            "note_no",
            saved_at.alias("saved_at"),
            is_complete.alias("is_complete"),
            body.alias("body"),
        )
    )


def execute_save_calls(turns: DataFrame, log_folder: str) -> DataFrame:
    """Append a note for each distinct save call in ``turns`` and return the appended notes."""
    calls = (
        turns.filter((col("speaker") == "ai") & (col("tool_name") == SAVE))
        .filter(present("run_id", "said_at", "turn_text"))
        .selectExpr("run_id", "said_at AS saved_at", "turn_text")
        .distinct()
    )
    text = note(col("saved_at"), col("turn_text")).alias("note")
    notes = materialize(calls.select("run_id", "saved_at", text), "notes")
    append_notes(notes, log_folder)
    return notes


@query
def save_research_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the agent's save calls, appending each text to a log as a timestamped note."""
    turns = read_table(spark, data_dir, "agent_turns")
    return execute_save_calls(turns, create_scratch_folder(spark, "research-log"))


@query
def parse_research_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the research logs into a table of timestamped notes."""
    return parse_notes(ensure_min_partitions(read_table(spark, data_dir, "note_files")))


@query
def research_log_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the agent's notes to a log and read them back from its files."""
    log_folder = create_scratch_folder(spark, "research-log")
    execute_save_calls(read_table(spark, data_dir, "agent_turns"), log_folder)
    return read_log(spark, log_folder).drop("file_path")
