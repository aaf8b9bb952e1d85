"""Load vocabulary files for public tokenizers."""

import base64
import os
from pathlib import Path

# Pre-tokenization pattern applied before byte-level BPE merges, for the public rank files.
SPLIT_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver, so executors do not need a copy.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file of ``<token in base64> <rank>`` lines."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}
