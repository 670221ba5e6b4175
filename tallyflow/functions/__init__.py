"""Column expressions for reading raw text fields and formatting results.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from tallyflow.functions.fields import (
    comma_fields,
    int_div,
    digits_to_long,
    equals_ignore_case,
    field,
    half_up_2dp,
    passengers_or_zero,
    signed_int,
    tuple_text,
    yes_flag,
)

__all__ = [
    "comma_fields",
    "int_div",
    "digits_to_long",
    "equals_ignore_case",
    "field",
    "half_up_2dp",
    "passengers_or_zero",
    "signed_int",
    "tuple_text",
    "yes_flag",
]
