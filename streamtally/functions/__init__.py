"""Column expressions shared by the jobs: text decoding and tokenising, arrival
ticks and epoch windows, and the validation of ad and device JSON payloads."""

from streamtally.functions.text import hashtag_filter, java_split, tokens, utf8_text
from streamtally.functions.time import epoch_millis, epoch_window_start, tick_of

__all__ = [
    "utf8_text",
    "java_split",
    "tokens",
    "hashtag_filter",
    "epoch_millis",
    "tick_of",
    "epoch_window_start",
]
