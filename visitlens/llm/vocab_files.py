"""Vocabulary files of tokenizers, read on the driver and sent to the executors.

The files are a few megabytes at most, so their bytes travel with the function
that needs them; executors need no access to the folder they came from.
"""

from __future__ import annotations

import os


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()
