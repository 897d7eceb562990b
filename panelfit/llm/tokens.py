"""Token ids of whole texts, from a public byte-level BPE vocabulary.

A byte-level tokenizer cuts a text into pieces before it merges bytes, and
always starts a piece at a space that a visible character follows.  Texts are
therefore cut there, each distinct piece is encoded once by the tokenizer, and
a text's ids are its pieces' ids in a row: the same ids as encoding the whole
text, many times faster on prose.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelfit.llm.tasks import map_batches, runs_of, worker_state

#: Pieces kept by a Python worker, some 200 bytes each.
MOST_PIECES = 1_000_000
#: Characters encoded at a time.
TEXT_RUN = 4_000_000


class _SpaceBeforeSpace(Exception):
    """A text has a space that no visible character follows, so it can't be cut at every space."""


class _Pieces(dict):
    """Ids of the pieces met lately, by piece; new ones are encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        self[piece] = ids
        return ids

    def forget(self, most: int) -> None:
        """Let go of what was not asked for lately, once there are more than ``most`` pieces."""
        if 2 * len(self) > most:
            self.older = dict(self)
            self.clear()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with the tokenizer
    file at ``path``; texts that hold a special token's string are encoded whole."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.special = [str(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cut = re.compile(r"(?= \S)")
        # Plain prose pieces: Latin letters, digits, ASCII marks but the apostrophe, and single line breaks.
        letters, marks = "A-Za-zÀ-ÖØ-öø-ÿ", re.escape("".join(c for c in string.punctuation if c != "'"))
        self.plain = re.compile(rf" ?[{letters}0-9{marks}]+(?:\n[{letters}0-9{marks}]+)*")
        self.units = re.compile(rf" ?[{letters}]+| ?[0-9]+| ?[{marks}]+|\n")
        # The visible stand-ins for bytes in which the merge model is written, taken from the tokenizer itself.
        characters = [chr(c) for c in range(256) if self.plain.fullmatch(chr(c))] + [" ", "\n"]
        self.visible = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in characters}
        self.space = self.visible[ord(" ")]
        self.word = re.compile(rf"( [{letters}]+)([{marks}]+)?")
        self.id_bytes = [i.tobytes() for i in np.arange(self.tokenizer.get_vocab_size(), dtype="<u4")]
        # Words after a space, by the word alone, and other pieces, by the whole piece.
        self.words = _Pieces(self._word_ids)
        self.others = _Pieces(self._ids)
        # Marks and line breaks between words: few, and met all the time.
        self.marks = _Pieces(self._merged)

    def _merged(self, unit: str) -> bytes:
        """A letter, digit or mark run's ids, straight from the merge model."""
        ids = self.id_bytes
        # Visible ASCII characters stand for themselves.
        shown = self.space + unit[1:] if unit[0] == " " and unit.isascii() else unit.translate(self.visible)
        return b"".join([ids[t.id] for t in self.merge(shown)])

    def _ids(self, text: str) -> bytes:
        """A plain piece's units go straight to the merge model, other text through the whole tokenizer."""
        if word := self.word.fullmatch(text):
            letters, marks = word.groups()
            return self._merged(letters) + self.marks[marks] if marks else self._merged(letters)
        if self.plain.fullmatch(text):
            return b"".join([self._merged(u) if u[-1].isalnum() else self.marks[u] for u in self.units.findall(text)])
        return self._whole(text)

    def _word_ids(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _SpaceBeforeSpace
        return self._ids(" " + word)

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._whole(text)
        for kept in (self.words, self.others, self.marks):
            kept.forget(MOST_PIECES)
        first, *rest = text.split(" ")
        try:
            return b"".join([self.others[first], *map(self.words.__getitem__, rest)])
        except _SpaceBeforeSpace:
            return b"".join(map(self.others.__getitem__, self.cut.split(text)))


def encoded_texts(path: str, texts: list[str | None], end_id: int | None) -> Iterator[tuple[int, list[bytes]]]:
    """(first index, ids of a run of texts), each text's ids followed by ``end_id``."""
    encoder = worker_state(f"encoder:{path}", lambda: TextEncoder(path))
    end = b"" if end_id is None else np.asarray([end_id], "<u4").tobytes()
    for a, b in runs_of(texts, lambda t: len(t or ""), TEXT_RUN):
        yield a, [encoder.encode(t or "") + end for t in texts[a:b]]


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int | None = None) -> DataFrame:
    """(doc_id, ids): one row per document; ``ids`` holds its text's token ids
    as little-endian unsigned 32-bit integers, then ``end_id`` if given.

    A null text is an empty one.  Repeated rows are encoded each."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, ids in encoded_texts(tokenizer_path, batch.column("text").to_pylist(), end_id):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, len(ids)), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, ids binary")
