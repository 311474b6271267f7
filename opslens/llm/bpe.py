"""Byte-pair encoding and decoding of whole texts.

Merging a piece keeps its adjacent pairs in a segment tree whose leaves hold (merge rank,
position).  The root is then always the leftmost pair of lowest rank; a merge changes three
leaves, each updated along one path to the root, until no pair is left that can merge.  That
takes n log n steps even for a piece that is as long as its text.
"""

from __future__ import annotations

import hashlib
import json
from itertools import chain

import regex
from pyspark.sql import DataFrame

from opslens.llm.chunks import split_chunks
from opslens.llm.texts import derive, id_and_text, kept_by_worker

SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"
#: How byte-level vocabularies split a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = 1 << 62


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in ascending order for
    the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def merge_pairs(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge a piece: ``merges`` maps a pair of ids to its rank and the merged id."""
    n = len(ids)
    if n < 2:
        return ids
    ids, following, before = list(ids), list(range(1, n + 1)), list(range(-1, n - 1))
    leaves = 1 << (n - 1).bit_length()
    tree = [NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        if found := merges.get((ids[i], ids[i + 1])):
            tree[leaves + i] = found[0] << 32 | i
    for k in range(leaves - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def update(i: int, key: int) -> None:
        k = leaves + i
        tree[k] = key
        while k > 1:
            k >>= 1
            left, right = tree[2 * k], tree[2 * k + 1]
            key = left if left < right else right
            if tree[k] == key:
                return
            tree[k] = key

    while tree[1] != NO_PAIR:
        i = tree[1] & 0xFFFFFFFF
        gone = following[i]
        ids[i] = merges[ids[i], ids[gone]][1]
        ids[gone] = -1
        after = following[i] = following[gone]
        update(gone, NO_PAIR)
        if after < n:
            before[after] = i
            found = merges.get((ids[i], ids[after]))
            update(i, found[0] << 32 | i if found else NO_PAIR)
        else:
            update(i, NO_PAIR)
        if (left := before[i]) >= 0:
            found = merges.get((ids[left], ids[i]))
            update(left, found[0] << 32 | left if found else NO_PAIR)
    return [x for x in ids if x >= 0]


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary given as tokenizers JSON."""

    def __init__(self, tokenizer_json: str, most: int = 12_000_000) -> None:
        whole = json.loads(tokenizer_json)
        vocabulary, letters = whole["model"]["vocab"], byte_letters()
        if whole["normalizer"] or whole["pre_tokenizer"]["type"] != "ByteLevel" or whole["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level vocabularies without a normalizer are read")
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in whole["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.of_byte = [vocabulary[letters[b]] for b in range(256)]
        as_byte = {c: b for b, c in letters.items()}
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.bytes_of = {i: bytes(map(as_byte.__getitem__, token)) for token, i in vocabulary.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.digits = {i: str(i) for i in self.bytes_of}
        self.pieces = regex.compile(PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.most, self.size, self.known = most, 0, {}

    def _chunk(self, chunk: str) -> list[int]:
        parts = self.specials.split(chunk) if self.specials else [chunk]
        out: list[int] = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(self.special[part])
            else:
                for piece in self.pieces.findall(part):
                    if (ids := self.known.get(piece)) is None:
                        ids = self.known[piece] = tuple(merge_pairs([self.of_byte[b] for b in piece.encode()], self.merges))
                        self.size += len(piece)
                    out += ids
        return out

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; chunks and pieces met before are looked up."""
        chunks, known = split_chunks(text), self.known
        for chunk in set(chunks).difference(known):
            if chunk not in known:  # else it is also a piece of a chunk before it
                known[chunk] = tuple(self._chunk(chunk))
                self.size += len(chunk)
        ids = list(chain.from_iterable(map(known.__getitem__, chunks)))
        if self.size > self.most:
            known.clear()
            self.size = 0
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special ones included; broken UTF-8 gives U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over the
    decoded text, so that two systems can compare their tokens without moving them.  Only the
    driver reads the file ``tokenizer_path``.  A null or empty text has no ids.  Repeated rows
    give repeated results, an empty table an empty one, and a null id stays null.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def both(texts: list[str]) -> list[tuple[int, str, str]]:
        codec = kept_by_worker(("codec", hash(sent.value)), lambda: BytePairCodec(sent.value))
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        rows = []
        for text in texts:
            ids = codec.encode(text)
            rows.append((len(ids), sha(",".join(map(codec.digits.__getitem__, ids))), sha(codec.decode(ids))))
        return rows

    return derive(id_and_text(docs, id_col, text_col), both, SCHEMA)
