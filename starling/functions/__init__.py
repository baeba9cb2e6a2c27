"""Column functions: lenient parsing, calendar arithmetic, text cleaning and stable keys.

All of them build Catalyst expressions, so they stay inside whole-stage code generation.
"""

from starling.functions.dates import (
    date_from_parts,
    epoch_millis_to_ts,
    epoch_seconds_to_ts,
    lenient_int,
    time_parts,
)
from starling.functions.keys import play_id_session, play_id_time, stable_id
from starling.functions.text import (
    clean_entity_text,
    clean_title,
    title_tokens,
    trim_spaces,
)

__all__ = [
    "clean_entity_text",
    "clean_title",
    "date_from_parts",
    "epoch_millis_to_ts",
    "epoch_seconds_to_ts",
    "lenient_int",
    "play_id_session",
    "play_id_time",
    "stable_id",
    "time_parts",
    "title_tokens",
    "trim_spaces",
]
