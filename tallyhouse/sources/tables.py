"""Input tables and their schemas. Each is stored in the data directory as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as a single file or a directory of files."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read with the declared schema, avoiding a schema inference job."""
        return spark.read.schema(self.schema).parquet(self.location(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read with the schema inferred from the files, ignoring the declared schema."""
        return spark.read.parquet(self.location(data_dir))


_TRIP_SCHEMA = (
    "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string, "
    "pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double"
)
_CENSUS_FEATURES_SCHEMA = (
    "age int, workclass string, fnlwgt int, education string, education_num int, marital_status string, "
    "occupation string, relationship string, race string, sex string, capital_gain int, capital_loss int, "
    "hours_per_week int, native_country string"
)
CENSUS_SCHEMA = f"{_CENSUS_FEATURES_SCHEMA}, income string"
NUMBERED_LINES_SCHEMA = "line_id bigint, line string"

TRIPS = Table("trips", _TRIP_SCHEMA)
LATE_TRIPS = Table("late_trips", _TRIP_SCHEMA)
ZONES = Table(
    "zones", "locationid bigint, borough string, zone string, service_zone string"
)
ZONE_LINES = Table("zone_lines", NUMBERED_LINES_SCHEMA)
CENSUS = Table("census", f"record_id bigint, {CENSUS_SCHEMA}")
CENSUS_LINES = Table("census_lines", NUMBERED_LINES_SCHEMA)
CENSUS_INTAKE = Table("census_intake", f"intake_id bigint, {_CENSUS_FEATURES_SCHEMA}")
SCORE_LOG = Table(
    "score_log", "score_id bigint, model_name string, score double, label int"
)
GRADIENTS = Table("gradients", "round_id bigint, worker int, gradient array<double>")
FEATURE_MATRIX = Table("feature_matrix", "sample_id bigint, features array<float>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from Python rows via Arrow, so it needs no Python workers and has a known size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
