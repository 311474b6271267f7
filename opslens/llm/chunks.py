"""Whole-text tokenization through caches of text chunks.

Tokenizers never merge across the border between a word and the white space after it, so a
text can be cut there and each chunk encoded alone.  Chunks repeat far more often than
texts: a worker encodes each one once and looks the rest up.  Texts in which such a border
is unclear (exotic white space next to plain one) are encoded whole, so the ids always equal
those of the library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable
from typing import Any

PLAIN = " \t\n\r\x0b\x0c"
_UNCLEAR = re.compile(rf"\0|[^\S{PLAIN}][{PLAIN}]")
_RUN = re.compile(rf"[{PLAIN}]{{2}}")
#: What a text must hold to match the first or the second pattern; looking for these signs is much faster.
_UNCLEAR_SIGNS = ["\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in PLAIN)]
_RUN_SIGNS = ["  ", " \n", "\n ", "\n\n", "\t", "\r", "\x0b", "\x0c"]
_CHUNK = re.compile(rf"[{PLAIN}]*[^{PLAIN}]+|[{PLAIN}]+")


def split_chunks(text: str) -> list[str]:
    """Cut a text into chunks of white space followed by a word; joined, they give the text."""
    if not text:
        return []
    if any(sign in text for sign in _UNCLEAR_SIGNS) and _UNCLEAR.search(text):
        return [text]
    if any(sign in text for sign in _RUN_SIGNS) and _RUN.search(text):
        return _CHUNK.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").removeprefix("\0").split("\0")


def separable(tokenizer_json: str) -> bool:
    """Whether chunks may be encoded alone: no added token holds or swallows white space."""
    return not any(
        t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in json.loads(tokenizer_json)["added_tokens"]
    )


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers ``value(ids)`` of every chunk.

    ``known`` holds values that stay; what is learned besides is forgotten once it exceeds
    ``most`` characters, which bounds the memory of a worker.
    """

    def __init__(
        self, tokenizer_json: str, value: Callable[[list[int]], Any], known: dict[str, Any] | None = None,
        most: int = 16_000_000,
    ) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = split_chunks if separable(tokenizer_json) else lambda text: [text] if text else []
        self.value, self.known, self.most = value, dict(known or {}), most
        self.values, self.size = dict(self.known), 0

    def encode(self, texts: Iterable[str]) -> Iterable[list[Any]]:
        """For each text, the values of its chunks in order."""
        for text in texts:
            chunks = self.split(text)
            if new := list(set(chunks).difference(self.values)):
                if self.size > self.most:
                    self.values, self.size = dict(self.known), 0
                    new = list(set(chunks).difference(self.values))
                found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
                self.values.update(zip(new, (self.value(x.ids) for x in found), strict=True))
                self.size += sum(map(len, new))
            yield list(map(self.values.__getitem__, chunks))


def bare_model(tokenizer_json: str) -> str | None:
    """The tokenizer without the steps that leave lower-case words as they are, or None if it has others.

    Such a tokenizer ignores case and white space and keeps letters apart from other signs.
    """
    parts = json.loads(tokenizer_json)
    steps = (parts["normalizer"] or {}).get("normalizers", [])
    space = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    split, *rest = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    pattern = split.get("pattern", {}).get("Regex", "").split("|")
    apart = r"[\p{L}]+" in pattern and r"[^\s\p{L}\p{N}]+" in pattern and (split["behavior"], split["invert"]) == ("Removed", True)
    plain = [(x["type"], x.get("add_prefix_space"), x.get("use_regex")) for x in rest] == [("ByteLevel", False, False)]
    if not apart or not plain or steps != [{"type": "NFC"}, space, {"type": "Lowercase"}]:
        return None
    return json.dumps(parts | {"normalizer": None, "pre_tokenizer": rest[0], "added_tokens": []})


class Remembered(dict):
    """Values that ``make`` works out when they are first looked up; ``size`` counts the characters of their keys."""

    def __init__(self, make: Callable[[str], Any]) -> None:
        self.make, self.size = make, 0

    def __missing__(self, key: str) -> Any:
        self.size += len(key)
        self[key] = value = self.make(key)
        return value


class WordEncoder:
    """Encodes texts chunk by chunk, and chunks by the words in them.

    " Word,", "word." and "\\nWORD" share one word if the tokenizer makes no difference between
    them.  ``value(ids)`` is remembered for chunks and for words, up to ``most`` characters each;
    values must add up as their ids do.
    """

    def __init__(self, tokenizer_json: str, value: Callable[[list[int]], Any], most: int = 16_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        bare = bare_model(tokenizer_json)
        self.bare = Tokenizer.from_str(bare) if bare else None
        self.split = split_chunks if separable(tokenizer_json) else lambda text: [text] if text else []
        self.value, self.most = value, most
        self.chunks, self.words = Remembered(self._chunk), Remembered(self._word)

    def _word(self, word: str) -> Any:
        return self.value(self.bare.encode(word, add_special_tokens=False).ids)

    def _chunk(self, chunk: str) -> Any:
        if self.bare:
            body = chunk.lstrip(PLAIN)
            word = body.rstrip(".,")
            if word.isalpha():
                stops = body[len(word) :]
                if word.isascii():
                    word = word.lower()
                if word.islower() and unicodedata.is_normalized("NFC", word):
                    return self.words[word] + self.words[stops] if stops else self.words[word]
        return self.value(self.tokenizer.encode(chunk, add_special_tokens=False).ids)

    def encode(self, texts: Iterable[str]) -> Iterable[list[Any]]:
        """For each text, the values of its chunks in order."""
        for text in texts:
            if self.chunks.size > self.most:
                self.chunks = Remembered(self._chunk)
            if self.words.size > self.most:
                self.words = Remembered(self._word)
            yield list(map(self.chunks.__getitem__, self.split(text)))
