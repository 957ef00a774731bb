"""Locates the vocabulary files of pretrained tokenizers. Each is read once and its contents are sent to the tasks."""

import os
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(folder) / name)
