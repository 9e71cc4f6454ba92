"""Text cleaning.

Delimiter stripping runs in the JVM.  Unicode NFKC normalisation has no built-in Spark
function, so it is an Arrow-batched pandas UDF: one vectorised call per batch of rows,
applied after the data has been reduced to the distinct values that need it.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters the lab dialect uses as delimiters and that are removed from text cells.
DELIMITER_CHARS = ",\t"


def strip_delimiters(c: Column, chars: str = DELIMITER_CHARS) -> Column:
    """Delete every comma and tab wherever it occurs; nulls stay null."""
    return F.translate(c, chars, "")


def strip_delimiters_all(df: DataFrame, chars: str = DELIMITER_CHARS) -> DataFrame:
    """Apply ``strip_delimiters`` to every string column in one projection."""
    cols = [
        strip_delimiters(F.col(f.name), chars).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def clean_column_names(df: DataFrame, chars: str = DELIMITER_CHARS) -> DataFrame:
    """Delete delimiter characters and surrounding blanks from the column names."""
    table = str.maketrans("", "", chars)
    return df.toDF(*[name.translate(table).strip() for name in df.columns])


@F.pandas_udf(T.StringType())
def normalize_email(s: pd.Series) -> pd.Series:
    """NFKC, strip surrounding white space, Unicode lower-case; empty results become null."""
    out = s.str.normalize("NFKC").str.strip().str.lower()
    return out.where(out.str.len() > 0, None)


_WS = re.compile(r"\s+")
_AROUND_DASH = re.compile(r"\s*-\s*")


def _name_key(value):
    if value is None:
        return None
    import unicodedata
    v = unicodedata.normalize("NFKC", value).lower()
    v = _WS.sub(" ", v)
    v = _AROUND_DASH.sub("-", v).strip()
    return v or None


@F.pandas_udf(T.StringType())
def normalize_compound_name(s: pd.Series) -> pd.Series:
    """NFKC and lower-case, white-space runs to one space, no blanks beside '-', trimmed."""
    return s.map(_name_key, na_action="ignore")
