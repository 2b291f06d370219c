"""The serving flow as a query over a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.plans.flows import ServingConfig, serve_archive
from spokeline.session import scratch_path
from spokeline.sources.warehouse import read_table, table_path


def serve_daily_top(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert the archive's winners via the topic into a copy of the stored winners and return the search index."""
    config = ServingConfig.under(spark, scratch_path(spark, "serving"))
    config.table.overwrite(read_table(spark, warehouse, "stored_winners"))
    serve_archive(spark, table_path(warehouse, "trips"), config)
    return config.index.read()
