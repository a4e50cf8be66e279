"""Names for helper columns that leave a caller's columns alone."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(docs: DataFrame, *wanted: str) -> list[str]:
    """``wanted``, each with as many underscores added as it takes to differ from all columns of ``docs``."""
    taken = {name.lower() for name in docs.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names
