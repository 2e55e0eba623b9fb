"""Column expressions shared by the cleansing, modelling and reporting jobs.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from spokehouse.functions.codes import (
    COUNTRY_NAMES,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode,
    standardize_country,
)
from spokehouse.functions.dates import calendar_months, parse_yyyymmdd, year_difference
from spokehouse.functions.numbers import truncating_div
from spokehouse.functions.text import has_outer_spaces, match_key, strip_spaces

__all__ = [
    "COUNTRY_NAMES",
    "CRM_GENDER_CODES",
    "ERP_GENDER_CODES",
    "MARITAL_STATUS_CODES",
    "PRODUCT_LINE_CODES",
    "calendar_months",
    "decode",
    "has_outer_spaces",
    "match_key",
    "parse_yyyymmdd",
    "standardize_country",
    "strip_spaces",
    "truncating_div",
    "year_difference",
]
