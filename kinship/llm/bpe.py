"""Fast exact token counts and ids for a byte-level BPE tokenizer file.

The tokenizer cuts a text into pre-tokens before it merges bytes, and a new
pre-token always begins where a run of white space ends.  So a text can be cut
there first, and each piece, most of which repeat, be tokenized on its own and
remembered.  The merges themselves run in the ``tiktoken`` library over the
vocabulary of the given file.
"""

from __future__ import annotations

import json
import re

import tiktoken
from tokenizers import Tokenizer

#: Where the pre-tokenizer of byte-level BPE cuts, as the libraries define it.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space.
_SPACE = ("\t-\r \x85\xa0" + "".join(map(chr, (0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
          + f"{chr(0x2000)}-{chr(0x200A)}")
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_REMEMBERED = 400_000
_LONG = 200


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level BPE writes each byte as one character: printable Latin-1 as
    itself, the others as the characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Memo(dict):
    """Remembers a function's value by text, up to a number of texts."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, piece: str):
        value = self.function(piece)
        if len(piece) <= _LONG:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[piece] = value
        return value


class ByteBpe:
    """Ids and pieces of texts for the content of a ``tokenizers`` JSON file."""

    def __init__(self, content: str):
        settings = json.loads(content)
        model = settings["model"]
        kinds = model["type"], (settings["pre_tokenizer"] or {}).get("type"), settings["normalizer"]
        if kinds != ("BPE", "ByteLevel", None) or settings["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"not a plain byte-level BPE tokenizer: {kinds}")
        self.special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        to_byte = _bytes_of_characters()
        ranks = {bytes(map(to_byte.__getitem__, s)): i for s, i in model["vocab"].items() if s not in self.special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self._split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def parts(self, text: str) -> list[str]:
        """The text cut at special strings; those are parts of their own."""
        return [p for p in self._split.split(text) if p] if self._split else [text]

    @staticmethod
    def pieces(part: str) -> list[str]:
        """The part cut where white space ends, so that pieces tokenize alone."""
        return _PIECE.findall(part)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file on the machine that plans the job, once
    the library that the file is for has accepted it."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    Tokenizer.from_str(content)
    return content
