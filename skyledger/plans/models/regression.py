"""Per-carrier linear regression of arrival delay on departure delay and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from skyledger.functions.timing import arrival_delay, departure_delay
from skyledger.operators.filters import non_empty
from skyledger.operators.parsing import with_parseable_clocks
from skyledger.sources.tables import read_table

# The two predictors are treated as collinear (no unique solution) if 1 - r**2 is below this.
COLLINEARITY_TOLERANCE = 1e-12


def fit_arrival_delay(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Fit arrival delay (y) on departure delay (x) and distance (z) by least squares per carrier.

    A negative ``distance_slope`` means that the carrier makes up time in the air. The normal
    equations are solved in closed form from means and covariances computed in one aggregation.
    """
    moments = [f"avg({name}) AS mean_{name}" for name in "xyz"] + [
        f"covar_pop({a}, {b}) AS {a}{b}"
        for a, b in ("xx", "xz", "zz", "xy", "zy", "yy")
    ]
    # Detect constant predictors by their range, since rounding can give them a tiny variance.
    predictors_vary = expr("min(x) < max(x) AND min(z) < max(z) AS varies")
    return (
        with_parseable_clocks(non_empty(flights, "carrier_code").filter("distance > 0"))
        .withColumns(
            {"x": departure_delay(), "y": arrival_delay(), "z": col("distance")}
        )
        .groupBy("carrier_code")
        .agg(count("*").alias("flights"), predictors_vary, *map(expr, moments))
        .filter("varies")
        .withColumn("determinant", expr("xx * zz - xz * xz"))
        .filter(
            f"flights >= {min_flights} AND determinant > {COLLINEARITY_TOLERANCE} * xx * zz"
        )
        .selectExpr(
            "*",
            "(xy * zz - zy * xz) / determinant AS departure_slope",
            "(zy * xx - xy * xz) / determinant AS distance_slope",
        )
        .selectExpr(
            "carrier_code",
            "flights",
            "mean_y - departure_slope * mean_x - distance_slope * mean_z AS intercept_s",
            "departure_slope",
            "distance_slope",
            "sqrt(greatest(yy - departure_slope * xy - distance_slope * zy, 0)) AS rmse_s",
        )
    )


def arrival_delay_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Fit arrival delay on departure delay and distance to show which carriers make up time."""
    return fit_arrival_delay(read_table(spark, tables, "flights"))
