"""Parquet tables that grow by runs: each run is a partition, and repeating it replaces that partition alone.

Spark writes a partition aside and moves it into place when the job ends, so
readers see a run whole or not at all, and a job that is stopped half-way is
simply run again under the same name. A run without rows changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

RUN = "run"
CURRENT = "current"


@dataclass(frozen=True)
class RunTables:
    """Tables by name under the folder ``root``, which the whole cluster shares."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def write(self, frame: DataFrame, table: str, run: str = CURRENT) -> DataFrame:
        """Write ``frame`` as the rows of ``run``, in place of those an earlier try left; returns them as written."""
        self.write_runs(frame.withColumn(RUN, F.lit(run)), table)
        return self.read(table, frame.schema, run)

    def write_runs(self, frame: DataFrame, table: str) -> None:
        """Write the rows of several runs, each under the name in its ``run`` column."""
        frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(self.path(table))

    def read(self, table: str, schema: StructType, run: str | None = None) -> DataFrame:
        """The rows of one run, or of all runs; none if nothing has been written yet."""
        rows = self.read_runs(table, schema)
        return (rows if run is None else rows.where(F.col(RUN) == run)).drop(RUN)

    def read_runs(self, table: str, schema: StructType) -> DataFrame:
        """The rows of all runs with the name of the ``run`` they are of."""
        columns = StructType([StructField(f.name, f.dataType) for f in schema] + [StructField(RUN, StringType())])
        try:
            return self.spark.read.schema(columns).parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], columns)

    # Tables that every micro-batch of a stream replaces take turns between two partitions, so that a
    # batch that is run again still finds the state the one before it left.
    def write_state(self, frame: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Write ``frame`` as the state of ``table`` after micro-batch ``batch_id``; returns it as written."""
        marked = frame.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        return self.write(marked, table, f"state-{batch_id % 2}").drop("batch_id")

    def read_state(self, table: str, schema: StructType, batch_id: int | None = None) -> DataFrame:
        """The state of ``table`` after micro-batch ``batch_id``, by default the newest."""
        rows = self.read(table, StructType([*schema.fields, StructField("batch_id", LongType())]))
        if batch_id is None:
            batch_id = rows.agg(F.max("batch_id")).first()[0]
        return rows.where(F.col("batch_id") == F.lit(batch_id).cast("bigint")).drop("batch_id")
