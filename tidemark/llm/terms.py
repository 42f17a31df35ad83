"""Counting the words of texts without holding a list of them."""

from __future__ import annotations

import re
from collections import Counter
from operator import itemgetter


def word_counts(pattern: re.Pattern[bytes], text: bytes) -> Counter[bytes]:
    """How often each match of the pattern occurs in UTF-8 text; only A-Z are lower-cased."""
    return Counter(map(itemgetter(0), pattern.finditer(text.lower())))
