"""Landed JSON documents read with fixed nested schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schemas import FEED_STATEMENT, TRADE_PAGE, WALLET_PAGE


def _read(spark: SparkSession, paths, schema) -> DataFrame:
    from ledgerspark.plans.warehouse import path_exists

    paths = [paths] if isinstance(paths, str) else list(paths)
    existing = [p for p in paths if path_exists(spark, p)]
    if not existing:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).json(existing)


def read_trade_pages(spark: SparkSession, paths) -> DataFrame:
    """Exchange trade pages, one JSON document per line."""
    return _read(spark, paths, TRADE_PAGE)


def read_wallet_pages(spark: SparkSession, paths) -> DataFrame:
    """Exchange wallet pages, one JSON document per line."""
    return _read(spark, paths, WALLET_PAGE)


def read_feed_statements(spark: SparkSession, paths) -> DataFrame:
    """Bank-feed statements, one JSON document per line."""
    return _read(spark, paths, FEED_STATEMENT)
