"""Score census records as their files arrive."""

from pyspark.sql import SparkSession

from tallyhouse.census import income
from tallyhouse.jobs.income import train_income_model
from tallyhouse.sources.folders import require_disjoint_paths
from tallyhouse.sources.tables import CENSUS_INTAKE
from tallyhouse.streaming.files import Stream, append_to_table, read_parquet_stream


def follow_income_scores(
    spark: SparkSession,
    census: str,
    intake: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> Stream:
    """Score each incoming record and append the result to a table.

    The first run trains the model on ``census`` and saves it to ``<output>/model``. Restarts load
    the saved model, so identical features get identical scores even if the census data has changed.
    """
    require_disjoint_paths(spark, [census, intake], [output])
    model_path = f"{output}/model"
    if not income.is_model_saved(spark, model_path):
        train_income_model(spark, census, model_path)
    intake_df = read_parquet_stream(
        spark, intake, CENSUS_INTAKE.schema, files_per_batch
    )
    return append_to_table(
        income.score(income.load_model(spark, model_path), intake_df), output, every
    )
