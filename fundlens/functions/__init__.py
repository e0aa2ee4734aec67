"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation and never leave the JVM."""

from fundlens.functions.casting import lenient_integer
from fundlens.functions.dates import (days_between_utc, days_between_in_zone,
                                      epoch_to_utc_date, hours_between)
from fundlens.functions.text import (concat_text, lower_text, remove_stop_words,
                                     split_on_spaces, split_on_spaces_trimmed,
                                     tokenize)

__all__ = [
    "lenient_integer", "days_between_utc", "days_between_in_zone", "epoch_to_utc_date",
    "hours_between", "concat_text", "lower_text", "remove_stop_words", "split_on_spaces",
    "split_on_spaces_trimmed", "tokenize",
]
