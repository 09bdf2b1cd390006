"""Built-in reports over a folder of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Most have a ``.sql`` file of the same name in this package. It contains a DuckDB reference
implementation, not optimized for scale, that the tests compare the report against.
"""

from __future__ import annotations

from importlib.resources import files


def get_report_sql(name: str) -> str:
    """Return a report's reference SQL, which queries views named after the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
