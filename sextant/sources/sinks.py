"""Writers that publish a result and hand back the stored copy.

Every writer refuses to replace an existing folder (``errorifexists``); jobs
pass a fresh run folder from :func:`sextant.session.job_folder`. Returning the
re-read table means callers see exactly what was published, and downstream
work starts from storage instead of recomputing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text(df: DataFrame, path: str, column: str = "report_line") -> DataFrame:
    """Write one string column as a text folder, one line per row.

    Returns the folder read back as text, with the column renamed to ``column``.
    """
    df.select(column).write.mode("errorifexists").text(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", column)


def format_report(df: DataFrame, template: str, *columns: str,
                  column: str = "report_line") -> DataFrame:
    """Render rows as text with a ``printf``-style template, e.g. ``"%s : %d"``."""
    from pyspark.sql import functions as F

    return df.select(F.format_string(template, *columns).alias(column))
