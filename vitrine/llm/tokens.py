"""Token ids of whole texts, one Arrow batch at a time.

The tokenizers used here never join text across the start of white space, nor an ASCII letter and
a punctuation mark after it, so a text's ids are those of the pieces between such places in a row. Each distinct piece is encoded once per Python
worker and remembered, up to `REMEMBERED` pieces; the ids of a batch are then gathered with array
arithmetic. Texts with white space outside ASCII or with a special token's name are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 600_000
_OTHER_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_IS_LETTER = np.isin(np.arange(256), [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])
_IS_MARK = np.isin(np.arange(256), [*b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~'])


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def encoder(path: str, special_tokens: bool = True) -> Encoder:
    """The worker's encoder for a tokenizer file, with what it remembers."""
    return Encoder(path, special_tokens)


class Encoder:
    """Encodes texts; the names of special tokens in them are ordinary text unless `special_tokens` are wanted."""

    def __init__(self, path: str, special_tokens: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([_OTHER_SPACE, *(f"(?i:{n})" for n in names if special_tokens)])
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row offsets and the flat token ids (32-bit) of the texts; null counts as empty."""
        offsets, pieces = _pieces(pc.fill_null(texts, ""), self.uncut)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if not distinct:
            return offsets, np.zeros(0, np.uint32)
        found = self._ids(distinct)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), "<u4")
        codes = coded.indices.to_numpy()
        sizes = lengths[codes]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        starts = (np.cumsum(lengths) - lengths)[codes]
        ids = flat[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ends[offsets], ids

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = [self.known.get(p) for p in pieces]
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
        for start in range(0, len(missing), 20_000):
            part = missing[start : start + 20_000]
            encoded = self.tokenizer.encode_batch_fast([pieces[i] for i in part], add_special_tokens=False)
            for i, one in zip(part, encoded):
                found[i] = np.array(one.ids, "<u4").tobytes()
                if len(pieces[i]) <= 40:
                    self.known[pieces[i]] = found[i]
        return found


def _pieces(texts: pa.Array, uncut: str) -> tuple[np.ndarray, pa.Array]:
    """Row offsets and the flat pieces, cut before white space and between a letter and a mark, but for texts with `uncut`."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, rows, data = texts.buffers()
    rows = np.frombuffer(rows, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or rows[-1] == rows[0]:
        return np.zeros(len(texts) + 1, np.int64), pa.array([], pa.large_string())
    text = np.frombuffer(data, np.uint8)[rows[0] : rows[-1]]
    space = _IS_SPACE[text]
    cut = np.zeros(len(space) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | (_IS_LETTER[text[:-1]] & _IS_MARK[text[1:]])
    whole = pc.match_substring_regex(texts, uncut).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(whole):
        cut[rows[i] - rows[0] : rows[i + 1] - rows[0]] = False
    cut[rows - rows[0]] = True
    edges = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges + rows[0]), data)
    return np.searchsorted(edges, rows - rows[0]), pieces
