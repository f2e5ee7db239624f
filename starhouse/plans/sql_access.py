"""SQL access for analysts: the warehouse tables as temporary views and
parameterised statements run through ``spark.sql(text, args=...)``, so
values are bound as literals and never pasted into the text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Arrivals per destination state name for one file month; parameters
# :year and :month.
STATE_ARRIVALS_FOR_MONTH = """
SELECT s.state_name, f.year, f.month, count(*) AS arrivals
FROM arrivals f
JOIN states s ON f.state = s.state_code
WHERE f.year = :year AND f.month = :month
GROUP BY s.state_name, f.year, f.month
"""


def register_views(tables: Mapping[str, DataFrame], prefix: str = "") -> list[str]:
    """Register each table as a temporary view named ``prefix + name``;
    returns the view names."""
    names = []
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


def run_sql(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run one SQL statement with named parameters (``:name``)."""
    return spark.sql(text, args=dict(args or {}))
