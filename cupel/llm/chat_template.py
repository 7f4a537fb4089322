"""Chat template that escapes and encodes each turn separately and wraps it in control tokens.

A conversation renders as::

    <s><<SYS>>system<</SYS>>[INST]user[/INST][ANSWER]assistant</s>[ROLE]tool[TURN]other[/TURN]

Control token ids are inserted directly and never encoded from text, so content cannot inject a
turn. Control strings in content are also escaped, which keeps the rendered text unambiguous.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import tiktoken

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[ANSWER]", "</s>"),
}
# Markers for all other roles. The role name is written between the first two.
_NAME = "[ROLE]"
_OPEN = "[TURN]"
_CLOSE = "[/TURN]"

# Control tokens are assigned ids after the base vocabulary, in this order.
CONTROL_STRINGS = (
    BOS_TOKEN,
    *chain.from_iterable(_ROLE_MARKERS.values()),
    _NAME,
    _OPEN,
    _CLOSE,
)
_ROLE_BY_START_MARKER = {
    start_marker: role for role, (start_marker, _) in _ROLE_MARKERS.items()
}

_ESCAPE_PATTERN = re.compile(rf"\\|(?={'|'.join(map(re.escape, CONTROL_STRINGS))}).")

# Byte-level BPE pre-tokenization pattern. Matching whitespace in blocks gives the same splits, but
# prevents very long whitespace runs from overflowing the regex engine's backtracking stack.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{4096})*\s+(?!\S)|\s+"


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    return _ESCAPE_PATTERN.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """Load a lossless byte-level BPE vocabulary and add the control tokens."""
    with open(ranks_file, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    special_tokens = {
        name: rank for rank, name in enumerate(CONTROL_STRINGS, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


class ChatTemplate:
    """Encodes conversation turns as token ids and decodes them back."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self._encoding = encoding
        self._ids = {
            name: [encoding.encode_single_token(name)] for name in CONTROL_STRINGS
        }
        self._first_reserved = self._ids[BOS_TOKEN][0]

    def assemble(
        self, turns: Iterable[tuple[str, str]], begin: bool, train_on_end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for a sequence of (role, text) turns."""
        segments = [(self._ids[BOS_TOKEN], False)] if begin else []
        for role, text in turns:
            if role not in _ROLE_MARKERS:
                segments += [(self._ids[_NAME], False), (self._encode(role), False)]
            start_marker, end_marker = _ROLE_MARKERS.get(role, (_OPEN, _CLOSE))
            is_trained = role == TRAINED_ROLE
            segments.append((self._ids[start_marker], False))
            segments.append((self._encode(text), is_trained))
            segments.append((self._ids[end_marker], is_trained and train_on_end))
        segment_tokens, trained_flags = zip(*segments)
        offsets = np.cumsum([0, *map(len, segment_tokens)])
        # Build the mask from a difference array: +1 at each trained segment's start, -1 at its end.
        deltas = np.zeros(offsets[-1] + 1, np.int8)
        np.add.at(deltas, offsets[:-1][list(trained_flags)], 1)
        np.add.at(deltas, offsets[1:][list(trained_flags)], -1)
        return (
            np.fromiter(chain.from_iterable(segment_tokens), np.int32),
            np.cumsum(deltas[:-1]) > 0,
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to text, keeping control strings and leaving content escaped."""
        return self._encoding.decode(ids.tolist())

    def content(self, ids: np.ndarray) -> str:
        """Decode token ids to the original unescaped text, dropping control tokens."""
        return unescape(self.render(ids[ids < self._first_reserved]))

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Parse token ids back into (role, text) turns."""
        role = ""
        for start, end in pairwise(np.flatnonzero(ids >= self._first_reserved)):
            marker = CONTROL_STRINGS[ids[start] - self._first_reserved]
            if marker == _NAME:
                role = self.content(ids[start:end])
            elif marker == _OPEN or marker in _ROLE_BY_START_MARKER:
                yield _ROLE_BY_START_MARKER.get(marker, role), self.content(
                    ids[start:end]
                )

    def _encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(escape(text))
