"""Approximate distinct player counts per period, using mergeable HyperLogLog sketches to avoid rescanning the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tallyhouse.functions.rows import explode_records
from tallyhouse.plans.datasets import SEASON_RANGE
from tallyhouse.sources.curated import read_table, replace_table

# 16,384 registers give a standard error below 1%.
LOG2_REGISTERS = 14


def store_season_sketches(batting: DataFrame, path: str) -> DataFrame:
    """Write and return one HyperLogLog sketch of player IDs per valid season in raw ``batting``."""
    valid_df = batting.filter(f"playerid != '' AND {SEASON_RANGE.condition()}")
    sketches = valid_df.groupBy("yearid").agg(
        count("*").alias("batting_rows"),
        hll_sketch_agg("playerid", LOG2_REGISTERS).alias("players"),
    )
    replace_table(sketches, path)
    return read_table(batting.sparkSession, path, sketches.schema)


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct player counts per season, per decade and overall."""
    season = col("yearid")
    start_years = {
        "season": season,
        "decade": season - season % 10,
        "all": lit(None).cast("int"),
    }
    periods = sketches.select(
        "*",
        explode_records(
            {"grain": grain, "start_year": year} for grain, year in start_years.items()
        ),
    )
    return periods.groupBy("grain", "start_year").agg(
        F.sum("batting_rows").alias("batting_rows"),
        hll_sketch_estimate(hll_union_agg("players")).alias("players_estimate"),
    )
