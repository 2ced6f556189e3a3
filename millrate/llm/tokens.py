"""Byte-level BPE tokens of texts, from a public vocabulary file."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
import tokenizers

#: How the vocabulary's texts were split before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

_LOADED: dict[str, tiktoken.Encoding | tokenizers.Tokenizer] = {}


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder named by TOKENIZER_DIR; every worker reads it there."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoder(path: str) -> tiktoken.Encoding:
    """The encoding of a vocabulary file, loaded once in each process."""
    if path not in _LOADED:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        _LOADED[path] = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _LOADED[path]


def _patient_encoder(path: str) -> tokenizers.Tokenizer:
    """The same vocabulary in a slower library that splits white space of any length."""
    path = os.path.splitext(path)[0] + ".json"
    if path not in _LOADED:
        _LOADED[path] = tokenizers.Tokenizer.from_file(path)
    return _LOADED[path]


def token_ids(path: str, text: str | None) -> np.ndarray:
    """Ids of a whole text; none for NULL or empty text."""
    try:
        return encoder(path).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # the regex gives up on about a million spaces in a row
        return np.array(_patient_encoder(path).encode(text, add_special_tokens=False).ids, np.uint32)
