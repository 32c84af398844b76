"""A folder of survey tables, one Parquet dataset per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RESPONSES = {2015: "responses_2015", 2023: "responses_2023"}
ROUTE_NETWORK = "route_network"
DATA_DICTIONARY = "data_dictionary"


@dataclass(frozen=True)
class SurveyFolder:
    """Survey tables stored as ``<folder>/<table>.parquet``.

    Reading is lazy: nothing is scanned until a query runs, and Catalyst
    prunes each scan to the columns the query uses.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def responses(self, year: int) -> DataFrame:
        return self.table(RESPONSES[year])

    def network(self) -> DataFrame:
        """The route network: ``route_network.parquet``, or else ``route_network.csv``."""
        parquet = self.path(ROUTE_NETWORK)
        if not _exists(self.spark, parquet):
            csv = f"{self.folder.rstrip('/')}/{ROUTE_NETWORK}.csv"
            if _exists(self.spark, csv):
                return read_route_network(self.spark, csv)
        return self.table(ROUTE_NETWORK)

    def dictionary(self) -> DataFrame:
        return self.table(DATA_DICTIONARY)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_route_network(spark: SparkSession, path: str) -> DataFrame:
    """The route network export from CSV (with header) or Parquet.

    Only ``Route_Name`` and ``Mode`` are used; both are read as text from
    CSV and cast where they are interpreted.
    """
    if path.rstrip("/").lower().endswith(".csv"):
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.parquet(path)
