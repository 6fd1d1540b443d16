"""The catalog of ticketing tables that every operator reads.

``Tables`` maps a table name to a DataFrame read with its declared schema. It
is built from a folder of Parquet tables (``name.parquet`` or ``name/``) or from
DataFrames a caller already has, and can swap single tables, which is how a job
runs the same operator over a batch plus the existing rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from stagedoor import schemas


def path_exists(path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that Spark reads it from."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return os.path.exists(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: ``name.parquet`` if present, else ``name``."""
    single = f"{folder.rstrip('/')}/{name}.parquet"
    return single if path_exists(single) else f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


class Tables(Mapping[str, DataFrame]):
    """Name → DataFrame catalog; tables are read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None or name not in schemas.TABLES:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return self[name]

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.TABLES)

    def __len__(self) -> int:
        return len(schemas.TABLES)

    def with_table(self, name: str, frame: DataFrame) -> "Tables":
        """A catalog equal to this one except that ``name`` is ``frame``."""
        frames = {key: self[key] for key in self._frames}
        frames[name] = frame
        return Tables(self.spark, self.folder, frames)
