"""Publish reports to a database in the Spark catalog."""

from pyspark.sql import DataFrame

from leadwise.errors import InputError
from leadwise.functions.values import quote_identifier
from leadwise.sources.store import Store


class CatalogDatabase:
    """Catalog tables in `database`, backed by data files in `store`.

    Publishing is atomic: new data is fully written before the table location is switched, so
    readers see either the old or the new version, and an interrupted write corrupts neither.
    """

    def __init__(self, store: Store, database: str):
        self.spark = store.spark
        self.store = store
        self.database = database
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {{folder}}",
            folder=store.root.path,
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with `df`, creating it with the same schema if it doesn't exist."""
        written_df = self.store.write(table, df)
        name = self._qualified(table)
        folder = self.store.current(table).path
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(name, folder, "parquet", written_df.schema)
        elif self.read(table).dtypes == written_df.dtypes:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=folder)
        else:
            raise InputError(
                f"{name} exists with other columns; drop it to publish these"
            )

    def _qualified(self, table: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"
