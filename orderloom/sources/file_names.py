"""Reversible escaping for file names that Spark ignores or cannot open."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIDDEN_DATA_FILES = "[_.]*.{csv,CSV,json,jsonl}"
_NEEDS_ESCAPE = r"\A[_.~]|:|\._COPYING_\z"
_ESCAPED = r"(?s)\A~escaped~(.*)~\z"


def escape_file_name(name: Column) -> Column:
    """Escape a file name so that Spark can read the file. Names that need no escaping are unchanged."""
    encoded = F.replace(
        F.replace(name, F.lit("%"), F.lit("%25")), F.lit(":"), F.lit("%3A")
    )
    return F.when(
        name.rlike(_NEEDS_ESCAPE), F.concat(F.lit("~escaped~"), encoded, F.lit("~"))
    ).otherwise(name)


def unescape_file_name(name: Column) -> Column:
    """Restore the original file name by reversing ``escape_file_name``."""
    encoded = F.regexp_extract(name, _ESCAPED, 1)
    decoded = F.replace(
        F.replace(encoded, F.lit("%3A"), F.lit(":")), F.lit("%25"), F.lit("%")
    )
    return F.when(name.startswith("~") & name.rlike(_ESCAPED), decoded).otherwise(name)
