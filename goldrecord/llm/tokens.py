"""Fast encoding of many texts with a `tokenizers` vocabulary file.

Vocabularies that drop white space encode each word by itself. For those, each
distinct word is encoded once per Python worker and its ids are looked up from
then on. Any other vocabulary encodes whole texts.
"""

from __future__ import annotations

import os
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from goldrecord.llm.bytewords import words_of

#: Bytes of text encoded at a time; each call sorts new words into the known ones.
ENCODED_BYTES = 1 << 22
#: Distinct words kept per Python worker (about 40 bytes each).
KEPT_WORDS = 2_000_000
#: Blanks and line ends part pieces, and so does a change between ASCII letters (1) and
#: ASCII digits or signs (2). The apostrophe and all bytes beyond ASCII (4) never part.
PIECES = np.array([
    0 if b in b" \n" else 4 if b >= 0x80 or b < 0x20 or chr(b) == "'" or b == 0x7F
    else 1 if chr(b).isalpha() else 2 for b in range(256)], dtype=np.uint8)
PROBE = ("It's a TEST, isn't it?\nYes: (42 of them!) don't...", "'re in", "x1y2 --z")


class WordEncoder:
    """Encodes texts to ids, equal to the library's own encoding of each whole text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for piece, i in vocabulary.items():
            self.ends_word[i] = piece.endswith("</w>")
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.forget()
        self.by_word = True
        whole = self._whole(PROBE)
        self.by_word = bool(self.ends_word.any()) and np.array_equal(
            whole[0], self.encode(pa.array(PROBE))[0])

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, texts) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, np.uint32) for e in
                 self.library.encode_batch_fast(list(texts), add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of each word; words of letters go through in one call."""
        plain = np.array([w.isalpha() for w in words])
        letters = [w for w, p in zip(words, plain, strict=True) if p]
        ids, _ = self._whole([" ".join(letters)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(letters) or (len(ends) and ends[-1] != len(ids)):
            return self._whole(words)
        other, other_sizes = self._whole([w for w, p in zip(words, plain, strict=True) if not p])
        sizes = np.empty(len(words), np.int64)
        sizes[plain] = np.diff(ends, prepend=0)
        sizes[~plain] = other_sizes
        out = np.empty(int(sizes.sum()), np.uint32)
        from_letters = np.repeat(plain, sizes)
        out[from_letters], out[~from_letters] = ids, other
        return out, sizes

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        found = np.searchsorted(self.keys, keys)
        return self.keys[np.minimum(found, len(self.keys) - 1)] == keys

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._words(words)
        at = len(self.ids) + np.cumsum(sizes) - sizes
        order = np.argsort(merged := np.concatenate([self.keys, keys]), kind="stable")
        self.keys = merged[order]
        self.at = np.concatenate([self.at, at])[order]
        self.size = np.concatenate([self.size, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in order, and the number of ids of each text (null: 0)."""
        if not self.by_word or any(pc.any(pc.match_substring(column, s)).as_py()
                                   for s in self.special):
            return self._whole(pc.fill_null(column, "").to_pylist())
        words = words_of(column, PIECES)
        distinct, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if not len(distinct):
            return np.zeros(0, np.uint32), np.zeros(len(column), np.int64)
        new = ~self._known(distinct)
        if len(self.keys) + new.sum() > KEPT_WORDS:
            self.forget()
            new[:] = True
        if new.any():
            raw = words.data.tobytes()
            self._learn(distinct[new], [
                raw[a:b].decode() for a, b in zip(words.start[example[new]].tolist(),
                                                  words.end[example[new]].tolist(), strict=True)])
        found = np.searchsorted(self.keys, distinct)
        at, size = self.at[found][which], self.size[found][which]
        total = np.cumsum(size)
        ids = self.ids[np.repeat(at - total + size, size) + np.arange(total[-1])]
        return ids, np.bincount(words.row, size, len(column)).astype(np.int64)


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, kept for the life of the Python worker."""
    kept = sys.modules.setdefault("goldrecord_encoders", types.ModuleType("goldrecord_encoders"))
    if path not in kept.__dict__:
        kept.__dict__[path] = WordEncoder(path)
    return kept.__dict__[path]


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_end(column: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As `WordEncoder.encode`, with `end_id` after each text's ids."""
    ids, sizes = encoder(path).encode(column)
    stops = np.cumsum(sizes)
    return np.insert(ids, stops, np.uint32(end_id)), sizes + 1
