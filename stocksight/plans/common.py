"""Input loading shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stocksight.operators.enrich import enrich, joined
from stocksight.sources.tables import read_input


@dataclass
class Inputs:
    """Lazy handles on the inputs of one data folder.

    Nothing is read until a plan is executed; each frame is a declared-schema
    Parquet scan, so Catalyst prunes columns and pushes filters into it.
    """

    spark: SparkSession
    data_dir: str

    @cached_property
    def fact(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "consumption_monthly")

    @cached_property
    def products(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "products")

    @cached_property
    def districts(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "districts")

    @cached_property
    def reports(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "stock_reports")

    @cached_property
    def joined(self) -> DataFrame:
        """Fact with both dimensions, before derivation (19 columns)."""
        return joined(self.fact, self.products, self.districts)

    @cached_property
    def enriched(self) -> DataFrame:
        """The 25-column enriched table E."""
        return enrich(self.fact, self.products, self.districts)
