"""Words of UTF-8 texts, cut the same way by every operator that compares words."""

from __future__ import annotations

# ASCII letters to lower case, other ASCII except digits to spaces; bytes of non-ASCII characters stay
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()
