"""Jobs of ``(spark, root)``: read the store feeds under ``root`` and run one
operator or a whole study. Every job returns a DataFrame in its documented
column order and types. ``catalog()`` maps job names to functions and
``expected_sql(name)`` returns the DuckDB query that states the same result,
used to test the Spark plans."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` ("name type, ...") in order, cast to those types."""
    cols = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def expected_sql(name: str) -> str | None:
    """The DuckDB statement of a job's result, if one exists."""
    path = resources.files("stridekit.plans").joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def catalog():
    """All jobs by name."""
    from stridekit.plans import registry
    return dict(registry.JOBS)
