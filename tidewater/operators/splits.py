"""Repeatable train/test split by a hash of the shipment id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_BUCKETS = 8  # buckets 0-7 of 10 train, 8-9 test


def bucket_col(key: Column) -> Column:
    """First four hex digits of MD5(key) as an integer, modulo 10."""
    return (F.conv(F.substring(F.md5(key), 1, 4), 16, 10).cast("int") % 10).cast("int")


def hash_split(df: DataFrame, key: str = "shipment_id") -> DataFrame:
    b = bucket_col(F.col(key))
    return df.withColumn("bucket", b).withColumn(
        "split", F.when(F.col("bucket") < TRAIN_BUCKETS, "train").otherwise("test")
    )
