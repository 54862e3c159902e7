"""Write change rows as labelled text lines for inspecting a job's input and output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changefold.entity import Entity
from changefold.functions.messages import format_labelled_row
from changefold.model import ENTITIES, PORTFOLIO
from changefold.operators.changes import (
    BEFORE_FIRST,
    Interpretation,
    filter_change_rows,
)
from changefold.operators.key_joins import join_changelog, table_changelog
from changefold.operators.relational import union_all
from changefold.sources.feeds import read_changes
from changefold.sources.tables import resolve_output_dir
from changefold.streaming import DRAIN, Pace, StreamJob
from changefold.streaming.joins import run_key_join


def labelled_change_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table job's input as text to ``lines``, partitioned by label, with one line per record."""
    path = f"{resolve_output_dir(spark, output_dir)}/lines"
    _format_change_lines(
        read_changes(spark, source_dir, *ENTITIES, reading=BEFORE_FIRST)
    ).write.partitionBy("label").text(path)
    return _parse_labeled_lines(spark.read.text(path))


def stream_print_sink(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Stream the topics and append each new record exactly once as a text line to ``lines``, partitioned by label."""
    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    lines = _format_change_lines(
        filter_change_rows(job.interpreted(dict.fromkeys(ENTITIES, BEFORE_FIRST)))
    )
    return _parse_labeled_lines(
        spark.read.text(job.run_to_files(lines, "lines", "text", ["label"]))
    )


def table_print_sink(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    reading: Interpretation = BEFORE_FIRST,
    pace: Pace = DRAIN,
) -> DataFrame:
    """Run the table job and write the changelogs of its three tables and the portfolio as labelled text.

    Unlike the raw record output, this omits no-op changes and includes the previous values of updated rows.
    """

    def format_table_changelog(replayed: DataFrame, entity: Entity) -> DataFrame:
        return table_changelog(replayed, entity).selectExpr(
            format_labelled_row(entity.label, entity.columns)
        )

    def format_portfolio_changelog(replayed: DataFrame) -> DataFrame:
        return join_changelog(replayed).selectExpr(
            format_labelled_row(PORTFOLIO.label, [*PORTFOLIO.key, *PORTFOLIO.columns])
        )

    job = StreamJob(spark, source_dir, output_dir, state_dir, pace)
    formatters = {
        entity.label: partial(format_table_changelog, entity=entity)
        for entity in ENTITIES
    }
    formatters[PORTFOLIO.label] = format_portfolio_changelog
    outputs = {
        job.output(label, "value string", "text"): formatter
        for label, formatter in formatters.items()
    }
    run_key_join(job, PORTFOLIO, reading, outputs)
    return _parse_labeled_lines(union_all(output.read() for output in outputs))


def _format_change_lines(changes: DataFrame) -> DataFrame:
    label_cases = " ".join(
        f"WHEN '{entity.topic}' THEN '{entity.label}'" for entity in ENTITIES
    )
    line_cases = " ".join(
        f"WHEN '{entity.topic}' THEN {format_labelled_row(entity.label, entity.columns)}"
        for entity in ENTITIES
    )
    return changes.selectExpr(
        f"CASE topic {label_cases} END AS label", f"CASE topic {line_cases} END AS line"
    )


def _parse_labeled_lines(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("substring_index(value, '> ', 1) AS label", "value AS line")
