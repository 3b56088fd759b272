"""Route rows to tables based on a table name expression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from uptally.functions.names import folder_name
from uptally.sinks.table import Table

ROUTE_COLUMN = "route"


class RoutedTables(Table):
    """Stores one partition per value of ``table_name``, all populated by a single write and commit.

    Adds a ``table_name`` column, which defaults to ``unknown`` when the expression is null.
    """

    def __init__(self, spark: SparkSession, path: str, table_name: Column):
        super().__init__(spark, path, [ROUTE_COLUMN])
        self._table_name = coalesce(table_name, lit("unknown"))

    def read_one(self, name: str) -> DataFrame:
        """Read a single table, using partition pruning to skip the other tables' files."""
        return self.read().filter(col(ROUTE_COLUMN) == folder_name(lit(name)))

    def _arrange(self, df: DataFrame) -> DataFrame:
        routing_columns = {
            "table_name": self._table_name,
            ROUTE_COLUMN: folder_name(self._table_name),
        }
        return super()._arrange(df.withColumns(routing_columns))
