"""Shipment facts for business metrics, limited to rows with a non-null status and carrier."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from parcelmill.functions.conditions import all_not_null
from parcelmill.functions.dates import month_start
from parcelmill.operators.calendar import DateRange
from parcelmill.operators.dimensions import star_join
from parcelmill.operators.joins import ensure_size_stats
from parcelmill.plans.warehouse import star
from parcelmill.plans.warehouse.places import with_fact_row_count


class Facts(ABC):
    """Source of small pre-aggregated DataFrames that are rolled up into metrics."""

    def __init__(self, calendar: DateRange):
        self.calendar = calendar

    @abstractmethod
    def cells(self, *group_cols: str) -> DataFrame:
        """Aggregate `shipments` and `shipping_cost` by carrier, status and `group_cols`.

        Supported columns are `status_reason`, `shipment_date`, `delivery_date` and `month_start`
        (the shipment month). The last three are null outside the calendar range. The result may
        contain a few rows for the same group.
        """

    def _with_calendar_dates(self, df: DataFrame) -> DataFrame:
        dates = {
            col: when(self.calendar.contains(col), F.col(col))
            for col in star.DATE_ROLES
        }
        return df.withColumns(dates).withColumn(
            "month_start", month_start("shipment_date")
        )


class StarFacts(Facts):
    """Aggregates from a star schema. The fact table is grouped by key before dimension joins."""

    def __init__(self, models: star.Models, calendar: DateRange = star.REPORTING_YEAR):
        super().__init__(calendar)
        self.models = models

    def cells(self, *group_cols: str) -> DataFrame:
        columns = ["carrier", "status", *group_cols]
        keys = [f"{name}_key" if name in star.ATTRIBUTES else name for name in columns]
        fact_df = self._with_calendar_dates(self.models[star.FACT])
        agg_df = fact_df.groupBy(*keys).agg(
            count("*").alias("shipments"), F.sum("shipping_cost").alias("shipping_cost")
        )
        agg_df = star_join(agg_df, self._members("carrier", "status"))
        if "status_reason" in group_cols:
            agg_df = star_join(
                ensure_size_stats(agg_df, "cells"),
                self._members("status_reason"),
                "left",
            )
        return agg_df.select(*columns, "shipments", "shipping_cost")

    def _members(self, *attributes: str) -> star.Models:
        return {
            f"{name}_key": self.models[f"dim_{name}"].dropna() for name in attributes
        }


class SilverFacts(Facts):
    """The same aggregates computed directly from Silver, for when no star schema has been built.

    Assigning surrogate keys and joining the dimensions back is a no-op, except that a place name
    matching several locations fans out the row. Each row is therefore weighted by its location
    matches. This avoids building the status reason dimension, the only one that grows with the data.
    """

    def __init__(self, silver: DataFrame, calendar: DateRange = star.REPORTING_YEAR):
        super().__init__(calendar)
        self._rows = with_fact_row_count(silver).filter(
            all_not_null("carrier", "status")
        )

    def cells(self, *group_cols: str) -> DataFrame:
        shipments_df = self._with_calendar_dates(self._rows)
        # Group by the weight too, so the cost is multiplied once per group instead of per row.
        agg_df = shipments_df.groupBy(
            "carrier", "status", *group_cols, "fact_rows"
        ).agg(
            (count("*") * F.col("fact_rows")).alias("shipments"),
            (F.sum("shipping_cost") * F.col("fact_rows")).alias("shipping_cost"),
        )
        return agg_df.drop("fact_rows")
