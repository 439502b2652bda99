"""Token ids of a byte-level vocabulary."""

from __future__ import annotations

import base64
import os

# How the vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(ranks_file: str):
    """Byte-level merge vocabulary of 50,256 ranks and its end-of-text mark."""
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


class ByteTokenizer:
    """Encodes whole texts of any length.

    ``ranks_file`` holds one base64 token and its rank a line.  Its splitter
    gives up on runs of about a million white-space characters; a text with
    such a run is encoded by the slower tokenizer file of the same vocabulary,
    which lies beside the rank file and ends in ``.json``.
    """

    def __init__(self, ranks_file: str) -> None:
        self.fast = load_encoding(ranks_file)
        self.whole_file = os.path.splitext(ranks_file)[0] + ".json"
        self.whole = None

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; none for a null or empty one."""
        try:
            return self.fast.encode(text or "", allowed_special="all")
        except ValueError:
            if self.whole is None:
                from tokenizers import Tokenizer
                self.whole = Tokenizer.from_file(self.whole_file)
            return self.whole.encode(text, add_special_tokens=False).ids
