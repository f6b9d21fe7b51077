"""Open a public tokenizer's vocabulary file inside tasks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

# No token reaches across the space that follows a word, in any of the supported JSON tokenizers.
_WORD_END = re.compile(r"(?<=\S) ")

# How a byte-level BPE splits text before it merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SEGMENT_LENGTH = 1 << 16


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, by default in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> PieceVocabulary | JsonVocabulary:
    """Read a file here, so that it travels with the tasks and executors need no copy of it."""
    kinds = {".model": PieceVocabulary, ".json": JsonVocabulary}
    file = Path(path)
    if file.suffix not in kinds:
        raise ValueError(f"expected a .model or .json vocabulary, not {file.name}")
    return kinds[file.suffix](file.read_bytes())


@dataclass(frozen=True)
class PieceVocabulary:
    """A sentencepiece BPE model."""

    content: bytes

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its ids, without added special tokens."""
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.content
        ).encode_as_numpy

    def locator(self) -> Callable[[str], tuple[list[int], list[tuple[int, int]]]]:
        """A function from a text to its ids and their offsets in code points."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)

        def locate(text: str) -> tuple[list[int], list[tuple[int, int]]]:
            encoded = model.encode_as_offset_mapping(text)
            return encoded["ids"], encoded["offsets"]

        return locate

    def can_splice(self, text: str, place: int) -> bool:
        """Merges run over the whole text, so one token boundary is as good as another."""
        return True


@dataclass(frozen=True)
class JsonVocabulary:
    """A `tokenizers` file whose model merges within words."""

    content: bytes

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its ids, without added special tokens.

        A plain byte-level BPE runs on tiktoken, which gives the same ids several times as fast.
        Its pattern matcher cannot take an endless word, so those go to the file's own library.
        """
        library = cache(self._open)
        fast = _as_tiktoken(json.loads(self.content))

        def by_library(text: str) -> np.ndarray:
            return np.array(
                library().encode(text, add_special_tokens=False).ids, np.uint32
            )

        def by_stretch(text: str) -> np.ndarray:
            return np.concatenate(
                [
                    (
                        by_library(stretch)
                        if len(stretch) > 2 * _SEGMENT_LENGTH
                        else fast.encode_to_numpy(stretch, allowed_special="all")
                    )
                    for stretch in _iter_segments(text)
                ]
            )

        return by_stretch if fast else by_library

    def locator(self) -> Callable[[str], tuple[list[int], list[tuple[int, int]]]]:
        """A function from a text to its ids and their offsets in code points."""
        library = self._open()

        def locate(text: str) -> tuple[list[int], list[tuple[int, int]]]:
            encoded = library.encode(text, add_special_tokens=False)
            return encoded.ids, encoded.offsets

        return locate

    def can_splice(self, text: str, place: int) -> bool:
        """Only at the end of a word is the split into words sure to be the same from any start."""
        return _WORD_END.match(text, place) is not None

    def _open(self) -> tokenizers.Tokenizer:
        library = tokenizers.Tokenizer.from_buffer(self.content)
        library.no_truncation()
        library.no_padding()
        return library


def _iter_segments(text: str) -> Iterator[str]:
    start = 0
    while cut := _WORD_END.search(text, start + _SEGMENT_LENGTH):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _as_tiktoken(spec: dict) -> tiktoken.Encoding | None:
    """The same tokenizer, if it is a plain byte-level BPE whose ids follow the order of merges."""
    model = spec["model"]
    split = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    is_plain = (
        (model["type"], split.get("type")) == ("BPE", "ByteLevel")
        and split.get("use_regex", True)
        and not (spec["normalizer"] or split["add_prefix_space"])
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token[flag]
            for token in added
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(" " in token["content"] for token in added)
    )
    if not is_plain:
        return None
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged != sorted(set(merged)):
        return None

    # Visible Latin-1 bytes stand for themselves, and the others are renumbered from 256.
    hidden = [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()]
    to_byte = dict(enumerate(hidden, 256))
    special = {token["content"]: token["id"] for token in added}
    ranks = {
        token.translate(to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
