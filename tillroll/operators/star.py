"""The star schema as one value: four dimensions and the sales fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.operators.facts import Dimensions


@dataclass
class Star:
    """Five DataFrames of one build: ``dim_*`` tables and ``fact_sales``."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    dim_country: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "dim_country": self.dim_country,
            "fact_sales": self.fact_sales,
        }

    def dimensions(self) -> Dimensions:
        return Dimensions(self.dim_customer, self.dim_product, self.dim_date, self.dim_country)
