"""Composed feed models and daily jobs.

Each query function takes ``(spark, folder)``: the folder holds the input tables as
``<name>.parquet``. Lower-level functions take and return DataFrames.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what query ``name`` returns, over tables registered as
    views under their own names; used to check the Spark plans."""
    return resources.files("landfall.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("landfall.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
