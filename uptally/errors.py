"""Data validation errors raised during loads."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 3


class DataValidationError(ValueError):
    """Raised when a strict load encounters invalid rows."""


def raise_if_not_empty(invalid_df: DataFrame, description: str) -> None:
    """Raise a single error with the row count and a few examples if ``invalid_df`` is not empty."""
    examples = invalid_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        formatted_examples = "; ".join(str(row.asDict()) for row in examples)
        raise DataValidationError(
            f"{invalid_df.count()} {description}, such as {formatted_examples}"
        )
