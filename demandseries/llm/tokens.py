"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_CHARS = 1 << 22
_LINE_WORDS = 256


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    The tokenizer must cut its input at every space, as word-level ones do; ids
    of a text are then those of its space-free parts in turn. Each part is given
    to the tokenizer once and its ids are kept, up to about ``max_kept`` parts, after
    which the memory starts anew.
    """

    def __init__(self, tokenizer_file: str, max_kept: int = 400_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.max_kept = max_kept
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; Arrow cuts and numbers the parts, so that Python sees each only once."""
        parts = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        numbered = parts.values.dictionary_encode()
        distinct = numbered.dictionary.to_pylist()
        if len(self.numbers) > self.max_kept:
            self._forget()
        self._learn([part for part in distinct if part not in self.numbers])
        number = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[numbered.indices.to_numpy()]
        lengths = self.lengths[number]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        starts = np.cumsum(self.lengths)[number] - lengths
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        cuts = ends[parts.offsets.to_numpy()].tolist()
        return [ids[start:end].tobytes() for start, end in zip(cuts, cuts[1:])]

    def _learn(self, parts: list[str]) -> None:
        lines = [parts[at:at + _LINE_WORDS] for at in range(0, len(parts), _LINE_WORDS)]
        encodings = self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)
        ids, lengths = [self.ids], [self.lengths]
        for line, encoding in zip(lines, encodings, strict=True):
            ends = np.cumsum([len(part) + 1 for part in line])
            first_chars = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(encoding.ids))
            ids.append(np.array(encoding.ids, "<u4"))
            lengths.append(np.diff(np.searchsorted(first_chars, ends), prepend=0))
        self.numbers.update(zip(parts, range(len(self.lengths), len(self.lengths) + len(parts)), strict=True))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a Python worker; later tasks of the worker use what it has learnt."""
    return TextEncoder(tokenizer_file)


def encoded(rows: Iterable[tuple[int | None, str | None]], tokenizer_file: str) -> Iterator[tuple[int | None, bytes]]:
    """Yield each row's id with the token ids of its text; a null text counts as empty."""
    encoder, ids, texts, size = text_encoder(tokenizer_file), [], [], 0
    for doc_id, text in rows:
        ids.append(doc_id)
        texts.append(text or "")
        size += len(texts[-1])
        if size >= _BATCH_CHARS:
            yield from zip(ids, encoder.encode(texts), strict=True)
            ids, texts, size = [], [], 0
    if ids:
        yield from zip(ids, encoder.encode(texts), strict=True)
