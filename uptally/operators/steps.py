"""User-defined filter and map steps."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True, eq=False)
class Step:
    """A single processing step. All fields are optional and are applied in declaration order.

    Use ``transform`` for logic that column expressions cannot express, such as ``mapInPandas``.
    """

    keep: Column | None = None
    assign: Mapping[str, Column] | None = None
    drop: Sequence[str] = ()
    transform: Callable[[DataFrame], DataFrame] | None = None


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order, passing the output of each step to the next."""
    for step in steps:
        if step.keep is not None:
            df = df.where(step.keep)
        if step.assign:
            df = df.withColumns(dict(step.assign))
        if step.drop:
            df = df.drop(*step.drop)
        if step.transform:
            df = df.transform(step.transform)
    return df
