"""A temporary workspace for the tables, topics and checkpoints of one run."""

import atexit
from functools import cached_property

from pyspark.sql import SparkSession

from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import Table, to_sql_literal
from footfall.sources.topics import StoredTopic


class Workspace:
    """A temporary database and directory on shared storage, both removed when the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_scratch_path(spark).absolute
        self.checkpoint = str(self.folder / "checkpoint")

    @cached_property
    def database(self) -> str:
        self.spark.sql(
            f"CREATE DATABASE {self.folder.name} LOCATION {to_sql_literal(self.folder)}"
        )
        if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self._drop_database)
        return self.folder.name

    def table(self, name: str, location: str | None = None) -> Table:
        """Return a table in the workspace database, stored in the workspace directory unless ``location`` is set."""
        return Table(
            self.spark, f"{self.database}.{name}", location or str(self.folder / name)
        )

    def topic(self, name: str, partitions: int = 3, **options: str) -> StoredTopic:
        return StoredTopic(
            self.spark, name, str(self.folder / "topics" / name), partitions, options
        )

    def _drop_database(self) -> None:
        if SparkSession.getActiveSession():
            self.spark.sql(f"DROP DATABASE {self.database} CASCADE")
