"""Predefined pipelines that run on a directory of exported tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. A plan only connects the tables to
a job, stream, report or model. Plans that write data use a temporary directory under
``spark.checkpoint.dir`` and return the data read back; the exported tables are never modified.

If a plan can be expressed in plain SQL, ``sql/<plan>.sql`` holds the equivalent DuckDB query.
"""

import re
from importlib.resources import files


def load_expected_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively expanding each ``{{other}}`` into a subquery."""
    template = (
        files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: f"(\n{load_expected_sql(match[1])})",
        template,
    )
