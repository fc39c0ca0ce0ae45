"""Token ids of whole texts from a tokenizer file, encoding each distinct piece once.

Byte-pair merges never cross from a word into the white space after it, nor from
a letter into a digit or punctuation, so the ids of a text are those of such
pieces in a row. Every executor process keeps the ids of the pieces it has met
and sends only new ones to the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import pyarrow as pa
from tokenizers import Tokenizer

CACHED_WORDS = 600_000
"""Words an executor process remembers before it starts afresh."""
LONGEST_CACHED = 64
TEXTS_AT_ONCE = 64

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MARKS = [chr(c) for c in range(33, 127) if not chr(c).isalpha()]


def _pieces(tokenizer: Tokenizer, drops_space: bool) -> re.Pattern:
    """A pattern for pieces of text that can be encoded apart; characters of special tokens never part them."""
    special = set("".join(token.content for token in tokenizer.get_added_tokens_decoder().values()))
    marks = "".join(re.escape(c) for c in _MARKS if c not in special) or "\\n"
    piece = f"[^{_SPACE}](?:[^{_SPACE}{marks}]+|(?<![A-Za-z])[{marks}])*"
    return re.compile(piece if drops_space else f"[{_SPACE}]*{piece}|[{_SPACE}]+")


@lru_cache(maxsize=4)
def text_encoder(path: str, drops_space: bool) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to their ids, as little-endian unsigned 32-bit integers.

    ``drops_space`` tells that the tokenizer ignores white space between words.
    No special tokens are added; where a text spells one out, it is that token.
    A null text has no ids.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    split = _pieces(tokenizer, drops_space).findall
    known: dict[str, bytes] = {}

    def encode(texts: list[str | None]) -> list[bytes]:
        if len(known) > CACHED_WORDS:
            known.clear()
        split_texts = [split(text or "") for text in texts]
        new = list(set().union(*split_texts).difference(known))
        for word, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False) if new else ()):
            known[word] = pack(f"<{len(found)}I", *found.ids)
        out = [b"".join(map(known.__getitem__, words)) for words in split_texts]
        for word in new:
            if len(word) > LONGEST_CACHED:
                del known[word]
        return out

    return encode


def encoded_rows(batch: pa.RecordBatch, encode: Callable[[list[str | None]], list[bytes]]) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, ids) of the rows of a batch, encoded some rows at a time."""
    for start in range(0, len(batch), TEXTS_AT_ONCE):
        rows = batch.slice(start, TEXTS_AT_ONCE)
        yield from zip(rows.column("doc_id").to_pylist(), encode(rows.column("text").to_pylist()))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
