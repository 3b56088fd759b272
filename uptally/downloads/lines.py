"""Load downloads from unvalidated JSON lines."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from uptally.errors import raise_if_not_empty
from uptally.functions.calendar import instant, month_start, utc_date
from uptally.functions.json import PARSED_COLUMN, document, parse_documents
from uptally.operators.layout import Field, infer_layout, layout_from_column_types
from uptally.operators.normalize import normalize
from uptally.operators.profile import profile_column_types
from uptally.operators.validate import (
    DriftMode,
    enforce_model_columns,
    typed_columns,
    violations,
)
from uptally.session import cached, materialize, run_together
from uptally.sinks.table import State, Table
from uptally.sources.tables import get_download_schema

LINE_KEY = ["line_id"]


def validate(lines: DataFrame, report_table: Table, strict: bool = False) -> None:
    """Write all download schema violations to ``report_table``. If ``strict``, then raise if there are any."""
    report_table.replace(
        violations(parse_documents(lines, "line"), get_download_schema(), LINE_KEY)
    )
    if strict:
        raise_if_not_empty(report_table.read(), "violations of the download model")


def classify(lines: DataFrame) -> DataFrame:
    """Add the schema's typed columns to each line, and an ``outcome`` indicating whether it can be loaded."""
    outcome = (
        when(~document().is_object(), "malformed")
        .when(col("timestamp").isNull(), "bad_timestamp")
        .when(col("project").isNull(), "bad_project")
        .otherwise("loaded")
    )
    typed_df = parse_documents(lines, "line").select(
        "*", *typed_columns(get_download_schema())
    )
    return typed_df.withColumn("outcome", outcome).drop(PARSED_COLUMN)


def append_evolving(
    lines: DataFrame,
    target: Table,
    malformed_table: Table,
    hints: Mapping[str, str] | None = None,
) -> None:
    """Append a batch with schema evolution, adding a column for each new top-level key that has a value.

    A column keeps its hinted or first inferred type. Values of another type are stored
    as JSON text in ``<column>__misfit``.
    """
    with _split_valid_and_malformed(lines) as (valid_df, malformed_df):
        _append_valid_and_malformed(
            valid_df, malformed_df, target, malformed_table, hints, {}
        )


def load_by_month(
    lines: DataFrame,
    target: Table,
    malformed_table: Table,
    hints: Mapping[str, str] | None = None,
) -> None:
    """Load each arrival month as in :func:`append_evolving`, resuming each table from its own checkpoint."""
    checkpoints = [
        instant(table.state.get("arrived_through", datetime.min))
        for table in (target, malformed_table)
    ]
    arrived_at = col("arrived_at")
    pending_df = lines.filter(arrived_at > min(checkpoints))
    batch_ends = (
        pending_df.groupBy(month_start(utc_date(arrived_at)))
        .agg(F.max(arrived_at))
        .collect()
    )
    batch_ends = sorted(end.astimezone(UTC) for _, end in batch_ends) or [
        min(checkpoints)
    ]
    for start, end in pairwise([min(checkpoints), *batch_ends]):
        with _split_valid_and_malformed(
            lines.filter((arrived_at > start) & (arrived_at <= end))
        ) as split_dfs:
            valid_df, malformed_df = (
                df.filter(arrived_at > checkpoint)
                for df, checkpoint in zip(split_dfs, checkpoints)
            )
            _append_valid_and_malformed(
                valid_df,
                malformed_df,
                target,
                malformed_table,
                hints,
                {"arrived_through": end.isoformat()},
            )


def load_fixed_columns(
    lines: DataFrame,
    mode: DriftMode,
    target: Table,
    drift_table: Table,
    malformed_table: Table,
) -> None:
    """Enforce the download schema's columns on the lines and overwrite ``target`` with the result.

    ``drift_table`` records the ``dropped_keys`` of each loaded line that had keys dropped.
    """
    with _split_valid_and_malformed(lines) as (valid_df, malformed_df):
        conformed_df = enforce_model_columns(
            valid_df, get_download_schema(), mode, LINE_KEY
        )
        drift_df = conformed_df.select(*LINE_KEY, "dropped_keys").filter(
            size("dropped_keys") > 0
        )
        run_together(
            lines.sparkSession,
            partial(target.replace, conformed_df.drop("dropped_keys")),
            partial(drift_table.replace, drift_df),
            partial(malformed_table.replace, malformed_df),
        )


def load_inferred(lines: DataFrame, target: Table) -> DataFrame:
    """Load the top-level keys with an unambiguous type as columns, and return a type profile of all keys."""
    with _split_valid_and_malformed(lines) as (valid_df, _):
        profile_df = materialize(profile_column_types(valid_df), "types")
        target.replace(
            _flatten_objects(
                valid_df, layout_from_column_types(profile_df, valid_df.columns)
            )
        )
    return profile_df


@contextmanager
def _split_valid_and_malformed(
    lines: DataFrame,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse the lines once and split them into valid (a single JSON object) and malformed."""
    with cached(parse_documents(lines, "line")) as parsed_df:
        is_object = document().is_object()
        yield parsed_df.filter(is_object), parsed_df.filter(~is_object).drop(
            PARSED_COLUMN
        )


def _append_valid_and_malformed(
    valid_df: DataFrame,
    malformed_df: DataFrame,
    target: Table,
    malformed_table: Table,
    hints: Mapping[str, str] | None,
    state: State,
) -> None:
    layout = infer_layout(valid_df, 0, hints, target.state.get("layout", ()))
    run_together(
        valid_df.sparkSession,
        partial(
            target.append,
            _flatten_objects(valid_df, layout),
            {**state, "layout": layout},
        ),
        partial(malformed_table.append, malformed_df, state),
    )


def _flatten_objects(valid_df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    (flattened_df,) = normalize(valid_df, "line", layout, "lines").values()
    return flattened_df
