"""Predefined jobs and reports. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables accept an ``output_dir``, which defaults to a new directory in the shared scratch space.
The ``sql`` directory contains DuckDB reference implementations of most queries, which the tests compare against.
"""

from pyspark.sql import SparkSession

from wattledger.session import new_scratch_path
from wattledger.sinks.editions import Edition


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path if none is given."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


def open_output_edition(spark: SparkSession, output_dir: str | None) -> Edition:
    """Open the current edition of the tables in a job's output directory."""
    return Edition(spark, resolve_output_folder(spark, output_dir))
