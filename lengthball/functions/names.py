"""Name folding for matching that ignores case and accents.

Folding is compatibility decomposition (NFKD), removal of combining marks and
full Unicode case folding.  It runs as an Arrow-batched pandas UDF because the
JVM has no built-in for NFKD with case folding; it only touches name columns.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDFs, so Python workers need not find the
# package on their own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(s: str | None, trim: bool = False) -> str | None:
    if s is None:
        return None
    if trim:
        s = s.strip()
    decomposed = unicodedata.normalize("NFKD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.casefold()


@F.pandas_udf(StringType())
def _fold(names: pd.Series) -> pd.Series:
    return names.map(lambda s: fold_text(s), na_action="ignore")


@F.pandas_udf(StringType())
def _fold_trimmed(names: pd.Series) -> pd.Series:
    return names.map(lambda s: fold_text(s, trim=True), na_action="ignore")


def fold_name(col: Column, trim: bool = False) -> Column:
    """The folded form of a name column; NULL stays NULL."""
    return _fold_trimmed(col) if trim else _fold(col)


def one_shorter(texts: Column) -> Column:
    """Every text of an array that loses one character of one of ``texts``."""
    def cuts(s: Column) -> Column:
        places = F.when(F.length(s) > 0, F.sequence(F.lit(1), F.length(s))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)))
    return F.flatten(F.transform(texts, cuts))
