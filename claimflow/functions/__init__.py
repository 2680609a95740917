"""Native column expressions used across the jobs."""

from claimflow.functions.text import (
    NDC_WIDTH,
    WHITESPACE,
    blank_to_null,
    clean_ndc,
    is_ndc11,
    parse_amount,
    parse_claim_date,
    parse_days_supply,
    parse_quantity,
    proper_ndc,
    std_diagnosis,
    std_name,
    std_text,
    strip_ws,
)

__all__ = [
    "NDC_WIDTH",
    "WHITESPACE",
    "blank_to_null",
    "clean_ndc",
    "is_ndc11",
    "parse_amount",
    "parse_claim_date",
    "parse_days_supply",
    "parse_quantity",
    "proper_ndc",
    "std_diagnosis",
    "std_name",
    "std_text",
    "strip_ws",
]
