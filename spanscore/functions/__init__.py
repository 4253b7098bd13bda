"""Column expressions: cleaners, entity sets, scores, prompts."""

from spanscore.functions import cleaners, entities, scoring, text
from spanscore.functions.common import empty_strings, safe_ratio, utc_date, utc_hour

__all__ = ["cleaners", "entities", "scoring", "text", "empty_strings", "safe_ratio",
           "utc_date", "utc_hour"]
