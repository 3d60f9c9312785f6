"""Column expressions shared by every job.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from revcell.functions.text import trim_text, utf8_length, code_points, is_blank
from revcell.functions.keys import (
    daily_key_valid,
    backfill_key,
    backfill_key_outcome,
    key_class,
    salted_form,
)
from revcell.functions.ids import document_id
from revcell.functions.time import epoch_seconds, day_start_seconds, epoch_day

__all__ = [
    "trim_text", "utf8_length", "code_points", "is_blank",
    "daily_key_valid", "backfill_key", "backfill_key_outcome", "key_class", "salted_form",
    "document_id", "epoch_seconds", "day_start_seconds", "epoch_day",
]
