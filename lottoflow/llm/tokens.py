"""Whole texts to token ids with the ``tokenizers`` library, at the price of their distinct words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lottoflow.llm.bytetext import running_hash, span_hash, text_blocks

#: A word of Latin letters, perhaps with a space before and ASCII punctuation behind it.
_PLAIN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+[!-/:-@\[-`{-~]*$"
#: A space and a word of Latin letters: such pieces can be encoded in one text with nothing between them.
_SPACED = r"^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
#: Tokenizers part a digit from such words on both sides, so it can stand between words that are encoded in one text.
_BETWEEN = "1"
#: First bytes of characters that are no white space, and last bytes that stand alone (ASCII). Three-byte characters
#: below U+4000 and two-byte ones below U+00C0 hold some white space and count as such.
_OPENS, _CLOSES = np.zeros(256, bool), np.zeros(256, bool)
_OPENS[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_CLOSES[0x21:0x7F] = True
_LETTERS, _STOPS = np.zeros(256, bool), np.zeros(256, bool)
_LETTERS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
_STOPS[[*b".,;:!?"]] = True


def piece_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Borders of pieces of UTF-8 texts that can be encoded on their own.

    These are row ends, places before a space that starts a word, around single newlines, and between a Latin letter
    and a stop. Byte-level and word-level pre-tokenizers never put characters from both sides into one token.
    """
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    before, two_before = padded[1:-1], padded[:-2]
    latin = (two_before == 0xC3) & (before >= 0x80)
    opens = np.append(_OPENS[data[1:]], False)
    line = (data == 0x0A) & opens & (_CLOSES[before] | latin)
    stop = _STOPS[data] & (_LETTERS[before] | latin & (before != 0x97) & (before != 0xB7))  # not after a multiplication or division sign
    border = np.zeros(len(data) + 1, bool)
    border[:-1] = ((data == 0x20) & opens) | line | stop
    border[1:] |= line
    border[offsets] = True
    return np.flatnonzero(border)


def code_pieces(column: pa.Array, codes_of: Callable[[pa.Array], pa.Array]) -> Iterator[tuple[int, np.ndarray, pa.Buffer]]:
    """Yield (first row, end of each row's code after a leading 0, joined codes) for blocks of whole texts.

    ``codes_of`` gets the distinct pieces of a block and returns the code of each.
    """
    for row, data, offsets in text_blocks(column, 2 << 20):
        borders = piece_borders(data, offsets)
        if len(borders) == 1:
            yield row, np.zeros(len(offsets), np.int64), pa.py_buffer(b"")
            continue
        pieces = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        coded = codes_of(pieces.dictionary).take(pieces.indices)
        _, ends, codes = coded.buffers()
        yield row, np.frombuffer(ends, np.int64)[np.searchsorted(borders, offsets)], codes


class Encoder:
    """Encodes texts at the price of their distinct pieces, which are mostly words.

    Pieces are remembered in Arrow columns, which take a quarter of the memory of a dictionary. Beyond twice
    ``max_pieces`` only those used last stay, so pieces in use stay known however long the input is.
    """

    def __init__(self, path: str, max_pieces: int = 400_000):
        from tokenizers import Tokenizer, pre_tokenizers
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.max_pieces = max_pieces
        # Row k of ``pieces`` has its ids in ``codes`` and was last used in round ``used[k]``; ``rows`` are in order of ``hashes``.
        self.pieces = self.codes = pa.array([b""], pa.large_binary())
        self.hashes, self.rows, self.used = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        apart = self._ids(["a", "a" + _BETWEEN + "a"])
        self.between = apart[1][1] if len(apart[1]) == 3 and apart[1][0] == apart[1][2] == apart[0][0] else None
        # Spaced words can go to the model as it wants them, each on a line, past the costly splitting of text.
        self.forms = self._word_forms()
        self.lines = Tokenizer(self.tokenizer.model)
        self.lines.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
        # Tokens that end a word, or else those that begin with a space, tell spaced words apart.
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.marks = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.marks[[k for token, k in vocabulary.items() if (token.endswith(self.suffix) if self.suffix else token.startswith("Ġ"))]] = True

    def _word_forms(self) -> dict[int, str] | None:
        """What the tokenizer makes of a space and of each Latin letter before it looks up tokens.

        None if letters change with their neighbours, or if words may hold tokens that were added to the vocabulary.
        """
        def form(text: str) -> list[str]:
            text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
            return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

        letters = [chr(k) for k in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if k not in (0xD7, 0xF7)]
        forms = {letter: "".join(form(letter)) for letter in letters}
        space = "".join(form(" a")).removesuffix(forms["a"])
        added = self.tokenizer.get_added_tokens_decoder().values()
        for word in (letters, letters[::-1]):
            if form(" " + "".join(word)) != [space + "".join(map(forms.get, word))] or not all(token.special for token in added):
                return None
        return {ord(letter): value for letter, value in forms.items()} | {0x20: "\n" + space}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, self.dtype) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str], spaced: bool) -> list[bytes] | None:
        """The ids of each word from one text of all, or None if they can't be told apart."""
        if spaced and self.forms:
            found, = self.lines.encode_batch_fast(["".join(words).translate(self.forms)], add_special_tokens=False)
            ids = np.array(found.ids, self.dtype)
        else:
            ids, = self._ids([("" if spaced else _BETWEEN).join(words)])
        if spaced:
            marked = np.flatnonzero(self.marks[ids])
            ends = marked + 1 if self.suffix else np.append(marked[1:], len(ids))
        else:
            ends = np.append(np.flatnonzero(ids == self.between), len(ids))
        if len(ends) != len(words) or ends[-1] != len(ids):
            return None
        value, width = ids.tobytes(), self.dtype.itemsize
        starts = np.append(0, ends[:-1] + (not spaced)) * width
        return [value[start:end] for start, end in zip(starts.tolist(), (ends * width).tolist())]

    def _learn(self, pieces: pa.Array) -> list[bytes]:
        """The ids of pieces that are not remembered."""
        column = pieces.cast(pa.large_string())
        texts = column.to_numpy(zero_copy_only=False).tolist()
        values: list[bytes] = [b""] * len(texts)
        spaced, plain = (pc.match_substring_regex(column, kind).to_numpy(zero_copy_only=False) for kind in (_SPACED, _PLAIN))
        spaced, plain = spaced & self.marks.any(), plain & (self.between is not None)
        other = np.flatnonzero(~spaced & ~plain).tolist()
        for places, kind in ((np.flatnonzero(spaced).tolist(), True), (np.flatnonzero(plain & ~spaced).tolist(), False)):
            for at in range(0, len(places), 1000):
                some = places[at:at + 1000]
                if (found := self._encode_words([texts[place] for place in some], kind)) is None:
                    other += some
                else:
                    for place, value in zip(some, found):
                        values[place] = value
        for place, ids in zip(other, self._ids([texts[place] for place in other])):
            values[place] = ids.tobytes()
        return values

    def _codes(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct pieces. Known ones are found by a hash and compared byte by byte; new ones are learned."""
        _, ends, data = pieces.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(pieces) + 1]
        hashes = span_hash(running_hash(np.frombuffer(data, np.uint8)[:ends[-1]]), ends[:-1], ends[1:])
        order, rows = np.argsort(hashes), np.empty(len(pieces), np.int64)
        rows[order] = self.rows[np.minimum(np.searchsorted(self.hashes, hashes[order]), len(self.rows) - 1)]
        new = np.flatnonzero(~pc.equal(self.pieces.take(pa.array(rows)), pieces).to_numpy(zero_copy_only=False))
        if len(new):
            learned = pieces.take(pa.array(new))
            rows[new] = len(self.pieces) + np.arange(len(new))
            self.pieces = pa.concat_arrays([self.pieces, learned])
            self.codes = pa.concat_arrays([self.codes, pa.array(self._learn(learned), pa.large_binary())])
            self.used = np.append(self.used, np.zeros(len(new), np.int64))
            new = new[np.argsort(hashes[new])]
            at = np.searchsorted(self.hashes, hashes[new])
            self.hashes, self.rows = np.insert(self.hashes, at, hashes[new]), np.insert(self.rows, at, rows[new])
        self.used[rows] = self.used.max() + 1
        codes = self.codes.take(pa.array(rows))
        if len(self.pieces) > 2 * self.max_pieces:
            self._forget()
        return codes

    def _forget(self) -> None:
        """Keep the ``max_pieces`` pieces that were used last."""
        keep = np.sort(np.argsort(self.used, kind="stable")[-self.max_pieces:])
        row = np.full(len(self.used), -1)
        row[keep] = np.arange(len(keep))
        stay = row[self.rows] >= 0
        self.hashes, self.rows, self.used = self.hashes[stay], row[self.rows[stay]], self.used[keep]
        self.pieces, self.codes = (column.take(pa.array(keep)) for column in (self.pieces, self.codes))

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of whole texts, without special tokens: 16 bits each if the vocabulary fits, else 32. A null counts as empty."""
        out = []
        for _, ends, codes in code_pieces(column, self._codes):
            codes = memoryview(codes)
            out += [codes[start:end].tobytes() for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file, kept from task to task."""
    return Encoder(path)
