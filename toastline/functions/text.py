"""Text normalization helpers run as Arrow-batched pandas UDFs (Spark has no Unicode NFC)."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_BLANKS = re.compile(r"[ \t\r\n\f\v]+")


def normalize_name_text(s: str | None) -> str | None:
    """NFC, Unicode default lower case (ß stays ß), outer blanks removed, inner runs to one space."""
    if s is None:
        return None
    t = unicodedata.normalize("NFC", s).lower()
    return _BLANKS.sub(" ", t).strip(" ")


@F.pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")
