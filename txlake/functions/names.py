"""One spelling for names that people and systems write differently."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.functions.text import without_outer_space

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def merchant_name(merchant: Column | str) -> Column:
    """A merchant as one spelling: composed accents, lower case, single spaces; null if nothing is left.

    Only names beyond ASCII can have composed accents, so only they are sent to Python.
    """
    text = F.col(merchant) if isinstance(merchant, str) else merchant
    composed = F.coalesce(_composed(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)
    name = without_outer_space(F.regexp_replace(F.lower(composed), r"(?U)\s+", " "))
    return F.when(name != "", name)
