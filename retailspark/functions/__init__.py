"""Column expressions shared by the operators."""

from retailspark.functions.columns import (
    ACTIVE,
    INACTIVE,
    active_since,
    addressing_title,
    address_number,
    address_street,
    days_before,
    days_after,
    full_name,
    has_non_ascii,
    is_padded,
    money_3,
    month_end,
    ratio_rounded,
    whole_amount,
)

__all__ = [
    "ACTIVE",
    "INACTIVE",
    "active_since",
    "addressing_title",
    "address_number",
    "address_street",
    "days_before",
    "days_after",
    "full_name",
    "has_non_ascii",
    "is_padded",
    "money_3",
    "month_end",
    "ratio_rounded",
    "whole_amount",
]
