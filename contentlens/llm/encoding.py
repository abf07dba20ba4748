"""Turning texts into token ids inside tasks, with public tokenizer files."""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable

#: Split pattern that belongs to the byte-level rank files.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids are remembered, and the longest of them in bytes; others are encoded whenever they occur.
REMEMBERED_PIECES, REMEMBERED_BYTES = 300_000, 64

#: Latin letters that normalisation leaves alone but for their case, and ASCII marks other than the apostrophe.
_LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148\u014a-\u017f]+"
_MARKS = r"[!-&(-/:-@\[-`{-~]*"
_WORD = re.compile(f"({_MARKS})({_LETTERS})({_MARKS})")


def default_folder() -> str:
    """The folder of tokenizer files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def length_counter(path: str) -> Callable[[str], int]:
    """A function giving a text's length in tokens under the rank file at ``path``."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


class _PieceIds(dict):
    """Ids of the pieces between white space, encoded when first asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self._word = Tokenizer.from_file(path)
        self._word.normalizer = None
        self._word.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode()
        word = _WORD.fullmatch(text)
        if word is None:
            ids = to_bytes(self.whole.encode(text, add_special_tokens=False).ids)
        elif word[1] or word[3]:
            ids = b"".join(self[part.encode()] for part in word.groups() if part)
        else:  # a single word, which needs neither normalising nor splitting
            ids = to_bytes(self._word.encode(text.lower(), add_special_tokens=False).ids)
        if len(self) < REMEMBERED_PIECES and len(piece) <= REMEMBERED_BYTES:
            self[piece] = ids
        return ids


def to_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes whole texts with a tokenizer that lower-cases and drops white space.

    Such a tokenizer never joins characters across white space, nor letters with marks
    around them, so a text's ids are the ids of its pieces in order and each distinct
    piece needs encoding only once.  Texts that may spell a
    special token are encoded as they are.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._known = _PieceIds(path)

    def __call__(self, data: bytes) -> bytes:
        """Ids of the UTF-8 text ``data``, as little-endian unsigned 32-bit integers."""
        if b"<|" in data:
            return to_bytes(self._known.whole.encode(data.decode(), add_special_tokens=False).ids)
        return b"".join(map(self._known.__getitem__, data.lower().split()))
