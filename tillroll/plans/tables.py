"""Loading the pipeline's input tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.daily import Dimensions
from tillroll.session import apply_recommended_conf, read_table


@dataclass
class Inputs:
    """The sales inputs of one installation, read lazily from ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def landing(self) -> DataFrame:
        """Delivered sale records with their arrival day (``sale_landing``)."""
        return self.table("sale_landing")

    @property
    def opening(self) -> DataFrame:
        """The hold snapshot left before the first batch day (``opening_hold``)."""
        return self.table("opening_hold")

    @property
    def products(self) -> DataFrame:
        return self.table("product_catalog")

    @property
    def vendors(self) -> DataFrame:
        return self.table("vendor_master")

    @property
    def rates(self) -> DataFrame:
        return self.table("currency_rates")

    @property
    def tickets(self) -> DataFrame:
        return self.table("parking_tickets")

    @property
    def lines(self) -> DataFrame:
        return self.table("landing_lines")

    def dims(self) -> Dimensions:
        return Dimensions(self.products, self.vendors, self.rates)


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Inputs under ``data_dir``; also applies the session settings the jobs rely on."""
    apply_recommended_conf(spark)
    return Inputs(spark, data_dir)
