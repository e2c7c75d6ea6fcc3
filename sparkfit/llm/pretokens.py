"""Cutting texts into pre-tokens exactly as a tokenizers file does.

The library's own pre-tokenizer is exact but slow.  Texts of common Latin characters, on
which Unicode versions agree, are cut by an equivalent compiled pattern instead.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

# Code points for which the compiled patterns are used: Latin letters and punctuation.
COMMON = [*range(0x180), *range(0x2010, 0x2028), 0x20AC]
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"


def _class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in COMMON if unicodedata.category(chr(c))[0] == kind)


LETTER, NUMBER, SPACE = _class("L"), _class("N"), "\t-\r \x85\xa0"
UNCOMMON = re.compile("[^" + "".join(re.escape(chr(c)) for c in COMMON) + "]")
# Words, numbers and other runs, each with one leading space, and white space.
BYTE_LEVEL_CLASSES = re.compile(
    f"{CONTRACTIONS}| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Words, single digits and other runs; white space is dropped.
WORD_CLASSES = re.compile(f"{CONTRACTIONS}|[{LETTER}]+|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+")


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def special_tokens(tokenizer) -> dict[str, int]:
    """Added tokens that the library recognises inside a text, with their ids."""
    return {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}


def splitter(tokenizer, pattern: re.Pattern, lower: bool = False) -> Callable[[str], tuple[list[str], int]]:
    """A function giving a text's pre-tokens and the number of special strings in it.

    Special strings end the pre-tokens beside them.  With ``lower``, texts are normalised
    by the tokenizer first, which for common characters means lower case.
    """
    specials = special_tokens(tokenizer)
    cut = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or "(?!)")

    def pieces(text: str) -> list[str]:
        if UNCOMMON.search(text) is None:
            return pattern.findall(text.lower() if lower else text)
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return exact_pieces(tokenizer, text)

    def split(text: str) -> tuple[list[str], int]:
        if "<" not in text or cut.search(text) is None:
            return pieces(text), 0
        parts = cut.split(text)
        return [piece for part in parts for piece in pieces(part)], len(parts) - 1

    return split


def exact_pieces(tokenizer, text: str) -> list[str]:
    """Pre-tokens by the library's own pre-tokenizer, as substrings of ``text``."""
    return [text[start:end] for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
