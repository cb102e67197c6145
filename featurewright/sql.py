"""Access to the reference SQL kept beside each query.

Some queries ship a plain-SQL statement of what they return, written against
the input tables registered as views under their own names. The test suite
runs these statements on an independent engine and compares the results with
the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<package>/<name>.sql``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
