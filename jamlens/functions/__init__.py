"""Column expressions used across jamlens."""

from jamlens.functions.text import (
    blank_punctuation,
    field,
    fold_case,
    name_key,
    nfkc,
    split_fields,
)
from jamlens.functions.values import (
    clean_id,
    empty_to_null,
    is_site_id,
    link_host,
    parse_creation_date,
)

__all__ = [
    "blank_punctuation",
    "clean_id",
    "empty_to_null",
    "field",
    "fold_case",
    "is_site_id",
    "link_host",
    "name_key",
    "nfkc",
    "parse_creation_date",
    "split_fields",
]
