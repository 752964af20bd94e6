"""Column expressions shared by the operators."""

from triage.functions.keyed import keyed_hash, keyed_uniform, pick_by_uniform
from triage.functions.text import (
    ARABIC_BLOCK, canonical_label, has_second_language, is_known_label, parse_send_time,
    send_time_form,
)

__all__ = [
    "ARABIC_BLOCK", "canonical_label", "has_second_language", "is_known_label", "keyed_hash",
    "keyed_uniform", "parse_send_time", "pick_by_uniform", "send_time_form",
]
