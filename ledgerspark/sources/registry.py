"""The source registry: which banks, brokers, feeds and exchanges are configured.

The registry is a small configuration table (one row per configured source).
Jobs join it to landed rows by ``source_id`` and leave the kind of join to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.profiles import BANK_PROFILES, BROKER_PROFILES, DEFAULT_BANK_PROFILE, DEFAULT_BROKER_PROFILE


def _profile_column(fmt, known: dict, default: str):
    return F.when(fmt.isin(list(known)), fmt).otherwise(F.lit(default))


def sources_of_kind(registry: DataFrame, kind: str, enabled_only: bool = True) -> DataFrame:
    """Registry rows of one kind, with the effective ``profile``.

    ``enabled`` null means disabled. A null or unknown format means the kind's
    default profile.
    """
    rows = registry.where(F.col("kind") == kind)
    if enabled_only:
        rows = rows.where(F.col("enabled") == F.lit(True))
    if kind == "bank_csv":
        profile = _profile_column(F.col("format"), BANK_PROFILES, DEFAULT_BANK_PROFILE)
    elif kind == "broker_csv":
        profile = _profile_column(F.col("format"), BROKER_PROFILES, DEFAULT_BROKER_PROFILE)
    else:
        profile = F.col("format")
    return rows.select("source_id", "source_name", "kind", "config_rank", "path", "enabled", profile.alias("profile"))


def attach_sources(lines: DataFrame, registry: DataFrame, kind: str, enabled_only: bool = True) -> DataFrame:
    """Inner-join landed lines to their configured sources of ``kind``."""
    src = (sources_of_kind(registry, kind, enabled_only))
    return lines.join(src.drop("kind", "path", "enabled"), "source_id", "inner")
