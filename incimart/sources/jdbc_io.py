"""Publishing tables to, and reading them from, relational databases.

Connection details always come from the caller (or from environment
variables the caller names); nothing is hard-coded.  Executors write their
partitions in parallel, ``batchsize`` rows per round trip, and at most
``num_partitions`` connections at a time.  Spark's overwrite is not atomic:
the table is truncated (or dropped) first and then filled partition by
partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def connection_properties(user: str | None = None, password: str | None = None,
                          driver: str | None = None, user_env: str = "INCIMART_DB_USER",
                          password_env: str = "INCIMART_DB_PASSWORD") -> dict[str, str]:
    """JDBC properties from explicit arguments or, failing that, from the
    named environment variables."""
    props: dict[str, str] = {}
    user = user if user is not None else os.environ.get(user_env)
    password = password if password is not None else os.environ.get(password_env)
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    return props


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 truncate: bool = True, batchsize: int = 10_000, num_partitions: int = 8) -> None:
    """Replace a database table with ``df`` (no index column is written).

    With ``truncate`` the existing table definition is kept and emptied;
    otherwise it is dropped and recreated from the DataFrame's schema.
    """
    (df.write.mode("overwrite")
     .option("truncate", truncate)
     .option("batchsize", batchsize)
     .option("numPartitions", num_partitions)
     .jdbc(url, table, properties=properties))


def jdbc_replace_many(frames: dict[str, DataFrame], url: str, properties: dict[str, str],
                      **options) -> None:
    """Replace several tables, one write per frame."""
    for table, df in frames.items():
        jdbc_replace(df, url, table, properties, **options)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a table, in parallel ranges of ``partition_column`` when given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions, properties=properties)
