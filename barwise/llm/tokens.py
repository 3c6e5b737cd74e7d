"""Byte-level BPE tokens of texts, from a public vocabulary file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

# Split pattern of the vocabulary: contractions, letters, digits, other, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The split pattern gives up on more white space in a row than a few 100,000 characters.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def default_vocabulary() -> str:
    """Path of the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=8)
def encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a ``tokenizers`` JSON file whose ids are in merge order.

    It gives the ids of the ``tokenizers`` library, several times as fast.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    # The file writes bytes as printable characters: those that are printable in
    # Latin-1 stand for themselves, the others follow from code point 256.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain}
    byte.update({chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))})
    ranks = {bytes(byte[c] for c in token): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str, text: str | None) -> np.ndarray:
    """Ids of any text, with the vocabulary file ``path``; a null text has none."""
    text, found, start = text or "", [], 0
    for run in LONG_SPACE.finditer(text):
        # The last white space before a word belongs to the word.
        stop = run.end() - (run.end() < len(text))
        found.append(encoding(path).encode_to_numpy(text[start:run.start()], allowed_special="all"))
        found.append(encoding(path, r"[\s\S]+").encode_to_numpy(text[run.start():stop]))
        start = stop
    found.append(encoding(path).encode_to_numpy(text[start:], allowed_special="all"))
    return np.concatenate(found)
