"""All star schema models, built on demand from one snapshot of the raw tables."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from beatmart.functions.rates import total
from beatmart.operators.dimensions import build_members
from beatmart.operators.joins import MaterializedFrame
from beatmart.operators.spatial_join import ShapeIndex
from beatmart.plans import facts, staging
from beatmart.plans.dimensions import (
    FACT_DIMENSIONS,
    SDE_DIMENSION,
    banded_ethnicities,
    dimension_tables,
)
from beatmart.plans.placement import (
    filter_coded_areas,
    distinct_places,
    join_to_areas,
    index_areas,
)
from beatmart.session import run_concurrently
from beatmart.sources.tables import DataFolder


class Models:
    """Builds the staging views, dimensions and facts, reusing shared intermediate results.

    ``raw`` provides the tables ``searches_raw``, ``lsoa_raw``, ``census_raw``, ``imd_raw`` and
    ``census_groups`` by name. A table is read only when a model needs it.
    """

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame] | DataFolder):
        self.spark = spark
        self.raw = raw
        self._labels: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create the models from the raw tables in ``data_dir``."""
        return cls(spark, DataFolder(spark, data_dir))

    @cached_property
    def searches(self) -> DataFrame:
        """The raw searches with typed columns added; ``location`` is still unparsed JSON."""
        return staging.type_searches(self.raw["searches_raw"])

    @cached_property
    def areas(self) -> ShapeIndex:
        """The boundaries, indexed for spatial joins."""
        return index_areas(self.raw["lsoa_raw"])

    @cached_property
    def members(self) -> MaterializedFrame:
        """The labels and IDs of all dimensions, derived from the unfiltered searches.

        Reuses the labels extracted by ``fact_stop_search``, if available, to avoid another scan.
        """
        labels = self.searches if self._labels is None else self._labels
        return build_members(labels, FACT_DIMENSIONS)

    @cached_property
    def ethnic_bands(self) -> DataFrame:
        """Lookup table from self-defined ethnicity (``sde``) to ``broad_sde``."""
        members = build_members(self.searches, [SDE_DIMENSION])
        return members.for_join(banded_ethnicities(members).drop("sde_id"))

    def area_codes(self) -> DataFrame:
        """Return the boundaries' distinct ``lsoa_code`` values, with or without geometry."""
        codes = self.raw["lsoa_raw"].select(col("lsoa21cd").alias("lsoa_code"))
        return codes.where(col("lsoa_code").isNotNull()).distinct()

    def stg_stop_search(self, strict: bool = False) -> DataFrame:
        """Return the staged searches."""
        return staging.stage_searches(self.raw["searches_raw"], strict)

    def stg_lsoa(self, strict: bool = False) -> DataFrame:
        """Return the staged boundaries."""
        return staging.stage_boundaries(self.raw["lsoa_raw"], strict)

    def stg_imd(self) -> DataFrame:
        """Return the staged deprivation ranks. ``fact_imd`` materializes this view."""
        return staging.stage_imd(self.raw["imd_raw"])

    def stg_demographics(self) -> DataFrame:
        """Return the population by area and census ethnic group."""
        return staging.stage_demographics(self.raw["census_raw"])

    def fact_stop_search(self) -> DataFrame:
        """Build the fact table of person searches joined to their containing areas."""
        searches = self.searches

        def build_locations_and_members() -> tuple[DataFrame, MaterializedFrame]:
            locations, self._labels = facts.extract_places_and_labels(searches)
            return locations, self.members

        (locations, members), areas = run_concurrently(
            self.spark, build_locations_and_members, lambda: self.areas
        )
        return facts.search_fact(searches, locations, areas, members)

    def fact_lsoa(self) -> DataFrame:
        """Build the fact table of area codes, names and geometries."""
        return facts.area_fact(self.stg_lsoa())

    def fact_demographics(self) -> DataFrame:
        """Build the fact table of population by area and ethnicity ID."""
        return facts.demographics_fact(
            self.stg_demographics(), self.raw["census_groups"]
        )

    def staging_views(self) -> dict[str, DataFrame]:
        """Return the four staging views, keyed by name."""
        return {
            "stg_stop_search": self.stg_stop_search(),
            "stg_lsoa": self.stg_lsoa(),
            "stg_imd": self.stg_imd(),
            "stg_demographics": self.stg_demographics(),
        }

    def search_marts(self) -> dict[str, DataFrame]:
        """Return the search fact table and the seven dimension tables, keyed by name."""
        return {
            "fact_stop_search": self.fact_stop_search(),
            **dimension_tables(self.members),
        }

    def area_marts(self) -> dict[str, DataFrame]:
        """Return the three area-level fact tables, keyed by name."""
        return {
            "fact_lsoa": self.fact_lsoa(),
            "fact_imd": self.stg_imd(),
            "fact_demographics": self.fact_demographics(),
        }

    def places_and_areas(
        self, searches: DataFrame, *group_cols: str, **conditions: Column
    ) -> tuple[DataFrame, ShapeIndex]:
        """Compute ``distinct_places`` for typed searches and build the area index concurrently."""
        return run_concurrently(
            self.spark,
            lambda: distinct_places(searches, *group_cols, **conditions),
            lambda: self.areas,
        )

    def place(self, searches: DataFrame) -> DataFrame:
        """Apply the fact table's filter and spatial join to typed searches, keeping their labels.

        Each row has an ``lsoa_code`` and represents ``copies`` rows of the fact table.
        """
        person_searches = facts.person_searches(searches)
        return join_to_areas(person_searches, *self.places_and_areas(person_searches))

    def banded_facts(self, **derived_cols: Column) -> DataFrame:
        """Apply ``place`` to all searches and add ``broad_sde``.

        ``derived_cols`` are computed first so the spatial join need not shuffle their inputs.
        """
        searches = self.searches.withColumns(derived_cols)
        located, broad_groups = run_concurrently(
            self.spark, lambda: self.place(searches), lambda: self.ethnic_bands
        )
        return located.join(broad_groups, "sde", "left")

    def count_by_place(self, *group_cols: str, **conditions: Column) -> DataFrame:
        """Compute the same result as ``count_facts`` by pre-aggregating per location.

        Takes one pass and avoids joining individual searches to areas. Suited to grouping keys
        with low cardinality per location, such as the force.
        """
        person_searches = facts.person_searches(self.searches)
        locations, areas = self.places_and_areas(
            person_searches, *group_cols, **conditions
        )
        located = filter_coded_areas(areas).locate(locations, ["lsoa_code", "copies"])
        sum_exprs = (
            total(col("copies") * col(name)).alias(name)
            for name in ("searches", *conditions)
        )
        return located.groupBy("lsoa_code", *group_cols).agg(*sum_exprs)
