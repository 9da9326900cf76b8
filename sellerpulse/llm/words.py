"""Words of a UTF-8 text, fast enough for whole corpora."""

from __future__ import annotations

#: Turns ASCII white space and signs into spaces.
_BREAKS = bytes.maketrans(bytes(b for b in range(128) if not chr(b).isalnum()), b" " * (128 - 62))


def split_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case. Every sign beyond ASCII counts as a letter."""
    return text.lower().translate(_BREAKS).split()
