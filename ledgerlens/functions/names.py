"""Normalize identifiers to suggest corrections for typos. Never used for join keys in financial calculations."""

from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_code(code: str) -> str:
    """Strip surrounding spaces and leading zeros from a vendor ID or other code, and uppercase ASCII letters."""
    return f"trim(LEADING '0' FROM translate(trim({code}), '{ascii_lowercase}', '{ascii_uppercase}'))"


@pandas_udf(StringType())
def loose_city(city: pd.Series) -> pd.Series:
    """Trim, NFC-normalize and lowercase a city name. Spark has no built-in for Unicode normalization."""
    return city.str.strip(" ").str.normalize("NFC").str.lower()
