"""Input tables of a data folder, where table NAME is the file or directory NAME.parquet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from beatmart.storage.files import sql_file_reference, is_file, is_file_smaller_than

# The fields of a search record as returned by the search service.
SEARCH_FIELDS = (
    "age_range",
    "outcome",
    "involved_person",
    "self_defined_ethnicity",
    "gender",
    "legislation",
    "outcome_linked_to_object_of_search",
    "datetime",
    "removal_of_more_than_outer_clothing",
    "outcome_object",
    "location",
    "operation",
    "officer_defined_ethnicity",
    "type",
    "operation_name",
    "object_of_search",
)
# Searches are requested, logged and overwritten in units of one force and month.
UNIT_KEY = ["force_name", "batch_month"]
RAW_SEARCH_COLUMNS = (*SEARCH_FIELDS, *UNIT_KEY)

# The default run date for queries over recorded responses.
RECORDED_ON = date(2026, 1, 15)

_SEARCHES = (
    ", ".join(f"{name} string" for name in RAW_SEARCH_COLUMNS)
    + ", loaded_at timestamp_ntz"
)
SCHEMAS = {
    "searches_raw": _SEARCHES,
    "patrol_searches": _SEARCHES,
    "police_forces": "force_name string, display_name string",
    "load_log": "batch_month string, force_name string, endpoint string, logged_at timestamp_ntz",
    "search_fetches": "fetch_id long, force_name string, batch_month string, attempt int, "
    "http_status int, fetched_at timestamp_ntz",
    "search_chunks": "chunk_id long, fetch_id long, landed_at timestamp_ntz, body string",
    "lsoa_raw": "fid long, lsoa21cd string, lsoa21nm string, lat double, lon double, "
    "geometry_wkt string",
    "boundary_pages": "response_id long, layer string, request_kind string, result_offset long, "
    "attempt int, http_status int, body string",
    "census_raw": "lsoa21cd string, ethnic_group string, age_band string, residents long",
    "census_groups": "ethnic_group string, sde_number long",
    "imd_raw": "lsoa_code_2021 string, lsoa_name_2021 string, district_name string, "
    "imd_rank long, imd_decile long",
    "lsoa_lookup": "old_code string, new_code string, change_kind string",
    "workbooks": "file_name string, subject string, file_bytes binary",
}

# Tables whose rows hold whole documents, which are far more expensive to parse than their size
# suggests. Each maps to its repartition keys: the columns that jobs first group it by.
_DOCUMENT_TABLES = {
    "lsoa_raw": ["fid"],
    "search_chunks": [],
    "boundary_pages": [],
    "workbooks": [],
}
# A single file below this size has too few row groups to parallelize across cores.
_SMALL_DOCUMENT_TABLE_BYTES = 512 << 20
# A micro-batch of this size takes minutes to process, which bounds the work lost if a job stops.
_BATCH_BYTES_PER_CORE = 1 << 30


class DataFolder:
    """Reads the tables of one folder by name: ``DataFolder(spark, path)["searches_raw"]``.

    Each table's files are listed once, so all derived DataFrames see the same snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        path = self.path_of(name)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        if name in _DOCUMENT_TABLES and is_file_smaller_than(
            self.spark, path, _SMALL_DOCUMENT_TABLE_BYTES
        ):
            num_partitions = self.spark.sparkContext.defaultParallelism
            df = df.repartition(num_partitions, *_DOCUMENT_TABLES[name])
        return self._tables.setdefault(name, df)

    def path_of(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def in_sql(self) -> dict[str, str]:
        """Map each table name to its Spark SQL file reference."""
        return {
            name: sql_file_reference(self.spark, self.path_of(name)) for name in SCHEMAS
        }

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, in order of arrival."""
        path = self.path_of(name)
        if is_file(self.spark, path):
            # File streams only accept directories and globs, so match the single file with a glob.
            path = f"{self.path}/{{{name}.parquet}}"
        batch_bytes = self.spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
