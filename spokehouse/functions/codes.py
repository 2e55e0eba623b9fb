"""Code tables used to standardise the source systems' coded values.

Codes are matched after removing spaces at both ends and upper-casing.
Anything that is not listed decodes to the default.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# CRM marital status: code -> label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}

# CRM gender: code -> label (spelled-out values are not codes here).
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}

# ERP gender: code or spelled-out value -> label.
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP gender as the original load script spells it (male in capitals).
ERP_GENDER_CODES_AS_WRITTEN = {"F": "Female", "FEMALE": "Female", "M": "MALE", "MALE": "MALE"}

# CRM product line: code -> label (the source's own spelling of "other Sales").
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "other Sales", "T": "Touring"}

# ERP country codes -> country names; other values are kept, trimmed.
COUNTRY_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _normalised_code(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def decode(col: Column | str, mapping: Mapping[str, str], default: str | None = NOT_AVAILABLE) -> Column:
    """Map a coded value through ``mapping``; unknown codes and NULL give ``default``."""
    code = _normalised_code(col)
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == key, F.lit(label)) if expr is None else expr.when(code == key, F.lit(label))
    return expr.otherwise(F.lit(default))


def standardize_country(col: Column | str) -> Column:
    """Country codes become names; blank or NULL becomes ``n/a``; other values are trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    code = _normalised_code(c)
    expr = F.when(c.isNull() | (F.trim(c) == ""), F.lit(NOT_AVAILABLE))
    for key, name in COUNTRY_NAMES.items():
        expr = expr.when(code == key, F.lit(name))
    return expr.otherwise(F.trim(c))
