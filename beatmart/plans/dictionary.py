"""The data dictionary: descriptions and profiling statistics for the models' columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from beatmart.functions.rates import total
from beatmart.operators.checks import Key, value_counts
from beatmart.operators.columns import literal_frame
from beatmart.plans.warehouse import STAGING_VIEWS

COLUMN_DESCRIPTIONS = {
    "age_range": "The age band of the person searched.",
    "broad_sde": "The broad band, one of five, of the self-defined ethnicity.",
    "eg": "The ethnic group as the census names it.",
    "fid": "The id of the boundary feature in its release.",
    "force_id": "The force's position among all forces in name order.",
    "force_name": "The id under which the source lists the police force.",
    "gender": "The gender of the person searched.",
    "imd_decile": "The area's tenth by deprivation; 1 is the most deprived.",
    "imd_rank": "The area's rank by deprivation; 1 is the most deprived.",
    "involved_person": "Whether a person was searched, and not only a vehicle.",
    "lat": "The latitude in degrees of the search, or of the area's label point.",
    "leg_id": "The legislation's position among all its labels in order.",
    "legislation": "The law under which the search was made.",
    "lon": "The longitude in degrees of the search, or of the area's label point.",
    "lsoa21cd": "The code of the ranked census area.",
    "lsoa21nm": "The name of the ranked census area.",
    "lsoa_code": "The code of the census area.",
    "lsoa_name": "The name of the census area.",
    "obj_id": "The search object's position among all its labels in order.",
    "ode": "The person's ethnicity as the officer saw it.",
    "ode_id": "The officer-defined ethnicity's position among all its labels in order.",
    "operation": "Whether the search was part of a police operation, as the source wrote it.",
    "operation_name": "The name of the police operation.",
    "outcome": "How the search ended.",
    "outcome_id": "The outcome's position among all its labels in order.",
    "outcome_linked_to_object": "Whether the outcome concerned what was searched for.",
    "pop_count": "The area's residents of the ethnic group, of all ages.",
    "removal_clothing": "Whether more than outer clothing was removed.",
    "sde": "The person's ethnicity in their own words.",
    "sde_id": "The self-defined ethnicity's position among all its labels in descending order.",
    "search_date": "The time on the local clock at which the search was made.",
    "search_object": "What was searched for.",
    "search_outcome": "How the search ended, as its outcome object names it.",
    "search_type": "Whether a person, a vehicle or both were searched.",
    "street_id": "The source's id of the nearest street.",
    "street_name": "The name of the nearest street.",
    "vehicle_in_search": "Whether a vehicle was searched along with the person.",
}


def data_dictionary(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, distinct count and description.

    Struct columns (points and shapes) are excluded.
    """
    columns = [
        (model, field.name)
        for model, df in models.items()
        for field in df.schema
        if not isinstance(field.dataType, StructType)
    ]
    key_ids = {
        Key(model, (name,)): key_id for key_id, (model, name) in enumerate(columns)
    }
    profiles = (
        value_counts(models, key_ids)
        .groupBy("key")
        .agg(
            total("row_count").alias("row_count"),
            total(when(col("value").isNull(), col("row_count"))).alias("null_rows"),
            count("value").alias("distinct_values"),
        )
    )
    metadata = literal_frame(
        profiles.sparkSession,
        [
            (
                key_id,
                model,
                name,
                "view" if model in STAGING_VIEWS else "table",
                COLUMN_DESCRIPTIONS[name],
            )
            for key_id, (model, name) in enumerate(columns)
        ],
        "key int, model string, column_name string, materialized string, description string",
    )
    metric_cols = profiles.drop("key").columns
    entries = metadata.join(profiles, "key", "left").fillna(0, metric_cols)
    return entries.select(
        "model", "column_name", "materialized", *metric_cols, "description"
    )
