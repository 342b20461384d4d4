"""Token ids by way of a memory of pieces.

Before its vocabulary comes into play, a tokeniser splits a text into pieces, mostly
words, which no token crosses. Most pieces of a text have occurred before. Looking up
their ids is much cheaper than encoding them again, and the ids are the same.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np

#: White space, digits, Latin letters and common marks: their lower case and composed form don't depend on their neighbours.
PLAIN = r"\t-\r -~\u00a1-\u00ac\u00ae-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u024f\u2010-\u2027\u2030-\u205e\u20ac\u2122"
#: Stands between pieces that are encoded together; plain text can't hold it.
SEPARATOR = "\0"
#: The splitting rule that a byte-level pre-tokeniser has built in.
BYTE_LEVEL_RULE = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Classes in a splitting rule, and what they match among plain characters.
CLASSES = {r"[^\s\p{L}\p{N}]": r"(?:[^\w\s]|_)", r"[\p{L}]": r"[^\W\d_]", r"[\p{N}]": r"\d"}


class PieceEncoder:
    """Encodes texts like the tokeniser, looking up the pieces it has seen.

    ``known`` holds the ids of at most ``most_pieces`` pieces; when full, it is
    emptied and filled anew. Texts with characters beyond ``PLAIN`` or a possible
    special token go through the whole tokeniser.
    """

    def __init__(self, tokenizer_json: str, known: dict[str, bytes] | None = None, most_pieces: int = 400_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole, self.vocabulary = (Tokenizer.from_str(tokenizer_json) for _ in range(2))
        for one in (self.whole, self.vocabulary):
            one.no_truncation()
            one.no_padding()
        self.vocabulary.normalizer = normalizers.Sequence([])
        self.vocabulary.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(SEPARATOR, "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        rules = json.loads(tokenizer_json)
        split = rules["pre_tokenizer"]
        rule = BYTE_LEVEL_RULE if split["type"] == "ByteLevel" else split["pretokenizers"][0]["pattern"]["Regex"]
        for written_as, plain in CLASSES.items():
            rule = rule.replace(written_as, plain)
        self.cut = re.compile(rule).findall
        self.lower = "Lowercase" in [step["type"] for step in (rules["normalizer"] or {}).get("normalizers", [])]
        self.unusual = re.compile(f"[^{PLAIN}]|<\\|").search
        self.kind = "H" if max(self.whole.get_vocab().values()) < 1 << 16 else "I"
        # In such a vocabulary a token has one character for each byte, and perhaps a mark of a word's end.
        suffix = rules["model"]["end_of_word_suffix"] or ""
        self.token_bytes = np.zeros(max(self.whole.get_vocab().values()) + 1, dtype=np.int64)
        for token, number in self.vocabulary.get_vocab().items():
            self.token_bytes[number] = len(token.removesuffix(suffix))
        self.most_pieces = most_pieces
        self.known = {} if known is None else known

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as native integers of two bytes, or four for a larger vocabulary (``kind``)."""
        unusual = [i for i, text in enumerate(texts) if self.unusual(text)]
        whole = dict(zip(unusual, self._ids(self.whole, [texts[i] for i in unusual])))
        pieces = [[] if i in whole else self.cut(text.lower() if self.lower else text) for i, text in enumerate(texts)]
        distinct = set().union(*pieces)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > self.most_pieces:
            self.known.clear()
            new = distinct
        self._learn(list(new))
        return [whole[i] if i in whole else b"".join(map(self.known.__getitem__, own)) for i, own in enumerate(pieces)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode many pieces as one text, and find each one's ids by the number of bytes they stand for."""
        for at in range(0, len(pieces), 1000):
            part = pieces[at:at + 1000]
            ids = np.array(self.vocabulary.encode_batch_fast([SEPARATOR.join(part)], add_special_tokens=False)[0].ids, dtype=self.kind)
            bounds = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(piece.encode()) for piece in part]), "right") * ids.itemsize
            raw, start = ids.tobytes(), 0
            for piece, end in zip(part, bounds.tolist()):
                self.known[piece] = raw[start:end]
                start = end

    def _ids(self, tokenizer, texts: list[str]) -> Iterator[bytes]:
        return (array(self.kind, x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False))
