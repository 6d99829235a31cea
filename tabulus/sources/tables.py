"""Declared schemas of the input tables and a reader that applies them.

Schemas are declared rather than inferred so that a scan never has to touch
the data to learn its types and so that a drifted file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARCELS = T.StructType(
    [
        T.StructField("parcel_id", T.LongType()),
        T.StructField("landuse_type_id", T.IntegerType()),
        T.StructField("bedroomcnt", T.DoubleType()),
        T.StructField("bathroomcnt", T.DoubleType()),
        T.StructField("calculatedfinishedsquarefeet", T.DoubleType()),
        T.StructField("taxvaluedollarcnt", T.DoubleType()),
        T.StructField("yearbuilt", T.DoubleType()),
        T.StructField("taxamount", T.DoubleType()),
        T.StructField("fips", T.DoubleType()),
        T.StructField("regionidzip", T.IntegerType()),
        T.StructField("lotsizesquarefeet", T.DoubleType()),
        T.StructField("garagecarcnt", T.DoubleType()),
        T.StructField("poolcnt", T.DoubleType()),
        T.StructField("unitcnt", T.DoubleType()),
        T.StructField("assessmentyear", T.IntegerType()),
        T.StructField("propertyzoningdesc", T.StringType()),
        T.StructField("propertycountylandusecode", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

LANDUSE_TYPES = T.StructType(
    [
        T.StructField("landuse_type_id", T.IntegerType()),
        T.StructField("landuse_desc", T.StringType()),
    ]
)

MEAL_CHECKS = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("total_bill", T.DoubleType()),
        T.StructField("tip", T.DoubleType()),
        T.StructField("sex", T.StringType()),
        T.StructField("smoker", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("size", T.IntegerType()),
    ]
)

CAR_MODELS = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("displ", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("cyl", T.IntegerType()),
        T.StructField("trans", T.StringType()),
        T.StructField("drv", T.StringType()),
        T.StructField("cty", T.IntegerType()),
        T.StructField("hwy", T.IntegerType()),
        T.StructField("fl", T.StringType()),
        T.StructField("class", T.StringType()),
    ]
)

DISTRICTS = T.StructType(
    [
        T.StructField("district_id", T.LongType()),
        T.StructField("district", T.StringType()),
        T.StructField("fertility", T.DoubleType()),
        T.StructField("agriculture", T.DoubleType()),
        T.StructField("examination", T.IntegerType()),
        T.StructField("education", T.IntegerType()),
        T.StructField("catholic", T.DoubleType()),
        T.StructField("infant_mortality", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "parcels": PARCELS,
    "landuse_types": LANDUSE_TYPES,
    "meal_checks": MEAL_CHECKS,
    "car_models": CAR_MODELS,
    "districts": DISTRICTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
