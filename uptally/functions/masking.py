"""Credential masking for tables that will be shared."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, length, lit, substring, when

from uptally.functions.names import quoted_col

# Names of the columns that hold credentials.
SENSITIVE_COLUMNS = ("token", "api_key", "username", "password")
MASK = "*****"


def mask(value: Column) -> Column:
    """Mask a value, keeping its first and last characters if it has at least three. Null becomes ``"None"``."""
    partially_masked = concat(
        substring(value, 1, 1), lit(MASK), substring(value, -1, 1)
    )
    return (
        when(value.isNull(), "None")
        .when(length(value) >= 3, partially_masked)
        .otherwise(MASK)
    )


def mask_columns(
    df: DataFrame, sensitive_cols: Collection[str] = SENSITIVE_COLUMNS
) -> DataFrame:
    """Mask the sensitive columns, matching their names case-insensitively."""
    lowercase_names = {name.lower() for name in sensitive_cols}
    cols_to_mask = [name for name in df.columns if name.lower() in lowercase_names]
    return df.withColumns(
        {name: mask(quoted_col(name).cast("string")) for name in cols_to_mask}
    )
