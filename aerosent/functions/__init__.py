"""Column expressions used across the operators; all run inside the JVM."""

from aerosent.functions.json import parse_json_value
from aerosent.functions.labels import (LABELS, UNKNOWN, capitalize_first, display_label,
                                       is_label, label_from_logits, or_unknown,
                                       sentiment_weight)
from aerosent.functions.time import (check_seconds, clock_label, epoch_seconds,
                                     format_epoch, format_second, parse_second_text,
                                     time_bucket)

__all__ = [
    "LABELS", "UNKNOWN", "capitalize_first", "check_seconds",
    "clock_label", "display_label", "epoch_seconds", "format_epoch",
    "format_second", "is_label", "label_from_logits", "or_unknown", "parse_json_value", "parse_second_text",
    "sentiment_weight", "time_bucket",
]
