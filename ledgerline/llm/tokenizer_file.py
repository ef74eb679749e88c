"""Reading a BPE tokenizer file and cutting texts into the words its merges apply to.

The file's text is what travels to the executors (a vocabulary has a fixed
size), so only the process that plans the job needs to reach the path.
"""

from __future__ import annotations

import json
import os
import re

from tokenizers import Tokenizer

WORD_END = "</w>"
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


def read_tokenizer(path: str | None = None) -> str:
    """The file's text; without a path, the word-level BPE file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(text: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordSplitter:
    """Cuts a chunk without ASCII white space into special tokens and words of byte characters.

    Plain ASCII is lower-cased and split here by the file's own pattern; any
    other chunk goes through the file's normaliser and splitter.
    """

    def __init__(self, text: str):
        self.tokenizer = load_tokenizer(text)
        self.special = {t["content"]: t["id"] for t in json.loads(text)["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def split(self, chunk: str) -> list[int | str]:
        """Ids of special tokens, and the words between them in order."""
        if self._special and "<|" in chunk:
            return [x for part in self._special.split(chunk) if part
                    for x in ([self.special[part]] if part in self.special else self._words(part))]
        return self._words(chunk)

    def _words(self, chunk: str) -> list[str]:
        if chunk.isascii() and chunk.isprintable():
            return _ASCII_PIECES.findall(chunk.lower())
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chunk))]
