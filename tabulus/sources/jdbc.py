"""Reading a query result from a relational database in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Run ``query`` in the database and read its rows over parallel connections.

    The query is sent as a derived table so the database plans its own joins
    and filters; Spark splits the read into ``num_partitions`` ranges of
    ``partition_column`` between the bounds (rows outside them still land in
    the first or last range).  Credentials and driver class come in
    ``properties``.
    """
    return spark.read.jdbc(
        url=url,
        table=f"({query}) AS extract",
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
