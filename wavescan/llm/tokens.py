"""Token ids of whole texts in tasks, by a tokenizer that encodes words on their own."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wavescan.llm.words import LOWER, Block

#: Byte classes: white space, ASCII letters, other ASCII, and bytes that only the tokenizer can
#: judge (the apostrophe of contractions, and all of non-ASCII text).
SPACE, LETTER, SIGN, OPEN = range(4)
CLASS = np.full(256, SIGN, np.uint8)
CLASS[list(b" \t\n\r\x0b\x0c")] = SPACE
CLASS[[b for b in range(128) if chr(b).isalpha()]] = LETTER
CLASS[[ord("'"), *range(128, 256)]] = OPEN


class WordEncoder:
    """Encodes texts piece by piece and remembers each piece's ids, as most words recur.

    For tokenizers that take lower-cased text, drop white space and never join letters with
    digits or signs. Texts that hold the tokenizer's special tokens are encoded whole. The
    memory is emptied at `most` pieces, which bounds it and changes no result.
    """

    def __init__(self, definition: str, most: int = 600_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.begin = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of the distinct `pieces` stands in the memory, which learns the new ones."""
        if len(self.known) > self.most:
            self._forget()
        found = pc.index_in(pieces, value_set=self.known)
        place = found.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        unseen = np.flatnonzero(found.is_null().to_numpy(zero_copy_only=False))
        place[unseen] = len(self.known) + np.arange(len(unseen))
        self._learn(pieces.take(pa.array(unseen)))
        return place

    def _learn(self, new: pa.Array) -> None:
        words = new.to_pylist()
        plain = [w.isascii() and w.isalpha() for w in words]
        rest = self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False)
        rest = iter([e.ids for e in rest])
        found = [[t.id for t in self.tokenizer.model.tokenize(w)] if p else next(rest) for w, p in zip(words, plain, strict=True)]
        ends = np.cumsum([len(x) for x in found], dtype=np.int64)
        self.known = pa.concat_arrays([self.known, new])
        self.begin = np.concatenate([self.begin, self.begin[-1] + ends])
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.int32)])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the block's texts, and the bounds of each text's ids among them."""
        kind = CLASS[block.data]
        keep = kind != SPACE
        first = np.ones(len(kind), bool)
        first[1:] = (kind[1:] != kind[:-1]) & (kind[1:] != OPEN) & (kind[:-1] != OPEN) | (kind[:-1] == SPACE)
        first[block.offsets[:-1][block.offsets[:-1] < len(kind)]] = True
        starts = np.flatnonzero(first & keep)
        at = np.concatenate([[0], np.cumsum(keep)])
        letters = LOWER[block.data[keep]]
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(at[starts], len(letters)).astype(np.int64)), pa.py_buffer(letters))
        coded = pieces.dictionary_encode()
        which = self._places(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        size = self.begin[which + 1] - self.begin[which]
        after = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(after[-1]) + np.repeat(self.begin[which] - after[:-1], size)]
        return self._with_special(block, ids, after[np.searchsorted(starts, block.offsets)])

    def _with_special(self, block: Block, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same, with texts that hold a special token encoded whole."""
        raw = block.data.tobytes()
        if not any(s in raw for s in self.special):
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:], strict=True)):
            if any(s in raw[a:b] for s in self.special):
                parts[i] = np.array(self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids, np.int32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts], dtype=np.int64)])


@lru_cache(1)
def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer; later tasks in the worker find its memory filled."""
    return WordEncoder(definition)
