"""Token ids of whole texts by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

CACHE_ENTRIES = 600_000
SPACE_BYTE = "\u0120"  # how a byte-level vocabulary writes the space

# White space before a space that white space or the end follows: there a byte-level
# tokenizer's own split does not fall before the space.
_JOINED_SPACES = re.compile(r"\s (?:\s|\Z)")
_LETTERS = re.compile(r"[^\W\d_]+")


def tokenizer_text(path: str) -> str:
    """The tokenizer file's JSON; tasks get it with their code, so workers need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts without special tokens, as little-endian ids of `width` bytes.

    A byte-level tokenizer splits before a single space and after a run of letters, so
    these pieces are encoded once and remembered. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        added = parts.get("added_tokens", [])
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not parts.get("normalizer")
            and not any(" " in x["content"] or x["content"][0].isalpha() or x["lstrip"] or x["rstrip"] for x in added)
        )
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith(SPACE_BYTE) for i in range(size)])
        self.recent: dict[str, bytes] = {}  # ids of a piece with a space before it
        self.older: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}  # ids of what follows a word's letters

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _spelled(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters only, each with a space before it.

        They are encoded as one text; a word's ids begin where a token begins with the space.
        """
        if not words:
            return []
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, self.dtype)
        cuts = [*(np.flatnonzero(self.opens[ids]) * self.width).tolist(), len(ids) * self.width]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces that the recent ones lack; all are remembered."""
        out, split, words, tails = {}, [], set(), set()
        for x in pieces:
            if (ids := self.older.get(x)) is not None:
                out[x] = ids
                continue
            if x.isalpha():
                words.add(x)
                continue
            found = _LETTERS.match(x)
            end = found.end() if found else 0
            if 0 < end < len(x) and x[end] != "'" and x[:end].isalpha():
                word, tail = x[:end], x[end:]
                split.append((x, word, tail))
                if word not in pieces and word not in self.recent:
                    words.add(word)
                if tail not in self.tails:
                    tails.add(tail)
            else:
                words.add(x)
        out |= {x: self.older[x] for x in words if x in self.older}
        new = [x for x in words if x not in out]
        plain = [x for x in new if x.isalpha()]
        out |= zip(plain, self._spelled(plain), strict=True)
        new = [x for x in new if x not in out]
        ids = self._whole([*(f" {x}" for x in new), *tails]) if new or tails else []
        out |= zip(new, ids, strict=False)
        if len(self.tails) > CACHE_ENTRIES:
            self.tails.clear()
            tails |= {x[2] for x in split}
            ids = ids[: len(new)] + self._whole([*tails])
        self.tails |= zip(tails, ids[len(new) :], strict=True)
        for x, word, tail in split:
            out[x] = (out.get(word) or self.recent[word]) + self.tails[tail]
        if len(self.recent) > CACHE_ENTRIES:
            self.older, self.recent = self.recent, {}
        self.recent |= out
        return out

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text (null: none)."""
        if not text:
            return b""
        if not self.by_piece or _JOINED_SPACES.search(text):
            return self._whole([text])[0]
        head, *rest = text.split(" ")
        first = self._whole([head])[0] if head else b""
        found = list(map(self.recent.get, rest))
        if None in found:
            ids = self._learn({x for x, y in zip(rest, found, strict=True) if y is None})
            found = [ids[x] if y is None else y for x, y in zip(rest, found, strict=True)]
        return first + b"".join(found)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(definition)
