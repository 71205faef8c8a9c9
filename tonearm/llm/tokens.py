"""Token ids of texts under a byte-level BPE vocabulary, the same as the ``tokenizers`` library gives.

The ids come from tiktoken, which is several times as fast. It can't split very long runs of
white space; texts with such a run go to the ``tokenizers`` library itself.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass

#: How the vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same splits where no two white-space characters meet; without the look-ahead it runs half as fast again.
PLAIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
#: The string that the vocabulary keeps as one token, and its id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
LONG_RUN = 10_000


@dataclass(frozen=True)
class Vocabulary:
    """Byte strings with their ids, and the tokenizer's own definition."""

    ranks: dict[bytes, int]
    definition: str

    def encoder(self) -> Callable[[str | None], list[int]]:
        """A function from a text to its ids; null counts as empty. Made where it is used, in a task."""
        import tiktoken
        from tokenizers import Tokenizer

        full, plain = (tiktoken.Encoding("documents", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens=SPECIAL_TOKENS)
                       for pattern in (SPLIT_PATTERN, PLAIN_PATTERN))
        meet, long_run = re.compile(r"\s\s").search, re.compile(r"\s{%d}" % LONG_RUN).search

        def encode(text: str | None) -> list[int]:
            if not text:
                return []
            if not meet(text):
                return plain.encode(text, allowed_special="all")
            if not long_run(text):
                return full.encode(text, allowed_special="all")
            return Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids

        return encode


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k") -> Vocabulary:
    """The vocabulary ``name`` of a tokenizer folder, by default the one in ``TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(f"{path}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{path}.json", encoding="utf-8") as definition:
        return Vocabulary(ranks, definition.read())
