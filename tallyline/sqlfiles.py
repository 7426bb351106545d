"""Reference SQL kept beside the operators, used to test them against an independent engine."""

from __future__ import annotations

import re
from importlib import resources


def read_sql(package: str, name: str) -> str:
    """The text of ``<name>.sql`` in a package of this library, e.g. ``read_sql('tallyline.operators', 'credit_metrics')``.

    A line ``-- After: <other>`` stands for the steps in ``<other>.sql`` of the same package.
    """
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"^-- After: (\w+)$", lambda m: read_sql(package, m[1]).rstrip("\n"), text, flags=re.MULTILINE)
