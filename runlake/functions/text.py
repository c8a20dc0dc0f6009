"""Column expressions for formatting and normalizing messages."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status message template for a load. Takes the record count and the entity label.
LOAD_MESSAGE = "Successfully processed %d %s (inserted new or updated existing)"

# Anchored at the start of a word, with possessive quantifiers, to avoid backtracking on very long words.
_WORD_WITH_DIGIT = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def load_message(record_count: Column, entity: Column) -> Column:
    return F.format_string(LOAD_MESSAGE, record_count, F.translate(entity, "_", " "))


def message_signature(message: Column) -> Column:
    """Normalize a message's first line, masking quoted names with ``?`` and words containing digits with ``#``."""
    first_line = F.substring_index(message, "\n", 1)
    masked = F.regexp_replace(
        F.regexp_replace(first_line, "'[^']*+'", "?"), _WORD_WITH_DIGIT, "#"
    )
    lowercased = F.translate(masked, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, "[ \t\r]+", " "))
