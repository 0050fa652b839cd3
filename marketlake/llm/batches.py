"""Work on texts in pieces of bounded size inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

PIECE_CHARS = 1_000_000

#: What each text counts on top of its characters, so that many empty texts don't share a piece.
PER_TEXT = 64


def pieces(texts: Iterable[str | bytes | None], chars: int = PIECE_CHARS) -> Iterator[list[str]]:
    """Lists of consecutive texts (or their bytes) of about ``chars`` characters; null becomes empty, a longer text stands alone."""
    piece: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, (str, bytes)) else ""
        if piece and size + len(text) + PER_TEXT > chars:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text) + PER_TEXT
    if piece:
        yield piece
