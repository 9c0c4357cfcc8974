"""Hand-kept side files: the list of excluded cities.

Side files arrive as delimited text or columnar files whose headers vary; they are matched by name here once, at the
boundary, and the rest of the library sees conformed columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import normalize_text


def read_side_file(spark: SparkSession, path: str, sep: str = ";") -> DataFrame | None:
    """Read a Parquet file or a delimited text file with a header (all columns as text); None if it cannot be
    read or does not exist."""
    try:
        if path.lower().endswith((".csv", ".txt")):
            return spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def excluded_cities(source: DataFrame | None, spark: SparkSession | None = None) -> DataFrame:
    """Distinct normalised cities from the first column whose header contains CIDAD (ignoring case), else the first
    column. Blank values are dropped; an absent source gives an empty result."""
    if source is None or not source.columns:
        if spark is None:
            raise ValueError("an absent source needs a session to build the empty result")
        return spark.createDataFrame([], "city string")
    picked = next((c for c in source.columns if "CIDAD" in c.upper()), source.columns[0])
    city = normalize_text(F.col(picked).cast("string"))
    return source.select(city.alias("city")).filter(F.col("city") != "").distinct()


def load_excluded_cities(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Load the excluded-city list from a file; an absent or unreadable file gives an empty list."""
    return excluded_cities(read_side_file(spark, path, sep), spark)
