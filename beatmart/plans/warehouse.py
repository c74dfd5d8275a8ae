"""Publish the star schema: four staging views, seven dimension tables and four fact tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from beatmart.plans.models import Models
from beatmart.plans.views import staging_statements
from beatmart.session import run_concurrently
from beatmart.storage.files import MetadataLog, sql_file_reference, qualify_path
from beatmart.storage.tables import inactive_slot, publish_view, write_table

STAGING_VIEWS = ("stg_stop_search", "stg_lsoa", "stg_imd", "stg_demographics")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``model`` name and ``row_count`` of each table."""
    counts = (
        df.agg(lit(name).alias("model"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, below: str = ""
) -> dict:
    """Overwrite tables concurrently at ``folder/NAME/below`` and return the stored tables."""
    jobs = (
        partial(write_table, df, f"{folder}/{name}/{below}")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *jobs)))


class Warehouse:
    """Blue-green mart storage: one Parquet directory per mart, partitioned into two build slots.

    Surrogate keys depend on sort order, so facts and dimensions from different builds must never
    be mixed. A build is written to the inactive slot, then one metadata log entry promotes it for
    all readers, including catalog views. A failure before promotion leaves the active build intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._notes = MetadataLog(spark, f"{path}/_builds")

    def exists(self) -> bool:
        """Return whether any build has been promoted."""
        return self._notes.latest() is not None

    def build(self, models: Models) -> dict[str, DataFrame]:
        """Rebuild and return all marts, registering them and the staging views for Spark SQL."""
        for name, view in models.staging_views().items():
            publish_view(view, name)
        return self.promote(self.stage(models))

    def stage(self, models: Models) -> dict[str, DataFrame]:
        """Write all marts to the inactive slot and return them."""
        write = partial(
            write_tables, folder=self._path, below=f"build={self._free_side()}"
        )
        search_marts, area_marts = run_concurrently(
            self._spark,
            lambda: write(self._spark, models.search_marts()),
            lambda: write(self._spark, models.area_marts()),
        )
        return search_marts | area_marts

    def promote(self, staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically make the marts returned by ``stage`` the active build."""
        schemas = {name: df.schema.jsonValue() for name, df in staged.items()}
        self._notes.add(side=self._free_side(), schemas=schemas)
        return {name: publish_view(df, name) for name, df in staged.items()}

    def tables(self) -> dict[str, DataFrame]:
        """Return the active build's marts, keyed by name."""
        active_build = self._notes.latest()
        if active_build is None:
            raise FileNotFoundError(f"There is no finished build in {self._path}")

        def read_mart(name: str) -> DataFrame:
            reader = self._spark.read.schema(
                StructType.fromJson(active_build["schemas"][name])
            )
            return reader.parquet(f"{self._path}/{name}/build={active_build['side']}")

        return {name: read_mart(name) for name in active_build["schemas"]}

    def register(self, database: str, raw_tables: Mapping[str, str]) -> list[str]:
        """Register all models as catalog views for other sessions and return their names.

        ``raw_tables`` holds SQL references to the raw tables, which the staging views read in
        place. The mart views resolve the active build at query time.
        """
        views = {
            "live_build": self._notes.latest_in_sql("side"),
            **staging_statements(raw_tables),
        }
        for name, df in self.tables().items():
            source = sql_file_reference(self._spark, f"{self._path}/{name}")
            is_active = f"build = (SELECT side FROM {database}.live_build)"
            views[name] = (
                f"SELECT {', '.join(df.columns)} FROM {source} WHERE {is_active}"
            )
        database_path = qualify_path(self._spark, f"{self._path}/_database")
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_path!r}"
        )
        for name, statement in views.items():
            self._spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {statement}")
        return [name for name in views if name != "live_build"]

    def _free_side(self) -> str:
        return inactive_slot((self._notes.latest() or {}).get("side"))
