"""Token ids of whole texts, encoding each distinct piece of text once.

Texts are cut where white space follows another character, and where a stop or
comma follows a letter.  The tokenizers used here never join characters across
such a place, so the ids of a text are the ids of its pieces, one after the
other.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa

from featurelake.llm.words import WHITE_SPACE, text_bytes

# Distinct pieces kept between batches by one Python worker (about 60 MB).
REMEMBERED = 300_000
# Longest tokenizer file that is sent along with a job's code.
MOST_FILE_BYTES = 64 << 20

_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE_SPACE)] = True
# First bytes of the characters that hold every white space outside ASCII (U+0085 to U+3000).
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, read where the job is started."""
    if os.path.getsize(path) > MOST_FILE_BYTES:
        raise ValueError(f"{path} is over {MOST_FILE_BYTES} bytes")
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True
# Byte-level BPE spells a byte as the character of that number if visible, else as the next free one from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLED = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}

_loaded: dict[str, object] = {}


def load_tokenizer(definition: str):
    """The tokenizer of a file's text, built once in each Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _loaded[key] = Tokenizer.from_str(definition)
    return _loaded[key]


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Positions of ASCII white space after a character that surely is none, and of stops after ASCII letters."""
    if len(data) < 2:
        return np.zeros(0, np.int64)
    space = _SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    before = data[at - 1]
    wide = before >= 0x80
    if wide.any():
        two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
        at = at[~(wide & (_WIDE_SPACE[two] | _WIDE_SPACE[three]))]
    return np.concatenate([at, np.flatnonzero(_STOP[data[1:]] & _LETTER[data[:-1]]) + 1])


class PieceEncoder:
    """Encodes text columns and remembers the ids of pieces between batches."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = load_tokenizer(definition)
        self.known: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        # Whether white space leaves no trace and capitals count as small letters, as in word-level vocabularies.
        self.plain_words = ids(" a B") == ids("a") + ids("b")

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a column of texts, and where each text's ids begin."""
        lengths, ids, first, codes = self._pieces(column)
        starts = np.cumsum(lengths) - lengths
        each = lengths[codes]
        before = np.cumsum(each) - each
        flat = ids[np.arange(int(each.sum())) + np.repeat(starts[codes] - before, each)]
        return flat, np.concatenate([[0], np.cumsum(each)])[first]

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        lengths, _, first, codes = self._pieces(column)
        return np.diff(np.concatenate([[0], np.cumsum(lengths[codes])])[first])

    def _one_word(self, piece: str) -> str | None:
        """A piece that is one word, spelled as the model's merges expect it; None for any other piece."""
        word = piece.strip(" \t\n\v\f\r") if self.plain_words else piece.removeprefix(" ")
        if not word.isalpha():
            return None
        if self.plain_words:
            piece = word.lower()
            if not word.isascii() and (piece != word or not unicodedata.is_normalized("NFC", word)):
                return None
        if piece.isascii():
            return piece.replace(" ", chr(_SPELLED[32]))
        return piece.encode().decode("latin-1").translate(_SPELLED)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces; single words skip the tokenizer's own splitting."""
        rest, tokenize = [], self.tokenizer.model.tokenize
        for piece in pieces:
            word = self._one_word(piece)
            if word is None:
                rest.append(piece)
            else:
                self.known[piece] = array("I", [t.id for t in tokenize(word)]).tobytes()
        for piece, coded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[piece] = array("I", coded.ids).tobytes()

    def _pieces(self, column: pa.Array):
        data, offsets = text_bytes(column)
        at = np.sort(np.concatenate([safe_cuts(data), offsets]), kind="stable")
        at = at[np.append(True, at[1:] != at[:-1])]
        if len(at) < 2:
            none = np.zeros(0, np.int64)
            return none, np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64), none
        pieces = pa.StringArray.from_buffers(
            len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
        ).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = distinct
        self._learn(new)
        found = [self.known[p] for p in distinct]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), np.uint32)
        return lengths, ids, np.searchsorted(at, offsets), pieces.indices.to_numpy()

