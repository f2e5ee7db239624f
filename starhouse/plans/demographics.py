"""Population reports over the city demographics dimension.

Rows are per city and race group, and city-level numbers repeat on every
race row of a city; they are taken once per city before summing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import share


def state_population_summary(demo: DataFrame) -> DataFrame:
    """Per state code: cities, total, foreign-born and veteran population,
    and the foreign-born share, without double counting race rows."""
    per_city = demo.groupBy("City", "State", "State_Code").agg(
        F.max("Total_Population").alias("tp"), F.max("Foreign_born").alias("fb"), F.max("Number_of_Veterans").alias("nv")
    )
    return per_city.groupBy("State_Code").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("tp").cast("bigint").alias("total_population"),
        F.sum("fb").cast("bigint").alias("foreign_born"),
        F.sum("nv").cast("bigint").alias("veterans"),
    ).withColumn("foreign_born_share", share("foreign_born", "total_population"))


def race_composition_by_state(demo: DataFrame) -> DataFrame:
    """People per race group and state, and each group's share of the
    state's counted people."""
    grouped = demo.groupBy("State_Code", "Race").agg(F.sum("Count").cast("bigint").alias("people"))
    state_total = F.sum("people").over(Window.partitionBy("State_Code"))
    return grouped.withColumn("share", share("people", state_total))
