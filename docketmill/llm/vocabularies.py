"""Locate tokenizer files and broadcast them to the executors."""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_TOKENIZER_BYTES = 64 * 1024**2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Name the folder that holds {name}, or set the environment variable TOKENIZER_DIR."
        )
    return str(Path(folder, name))


def read_model_file(path: str) -> bytes:
    """Read a tokenizer file as bytes. Raises ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_TOKENIZER_BYTES} bytes, which is too much to broadcast."
        )
    return Path(path).read_bytes()


def read_tokenizer(path: str) -> str:
    """Return the JSON of a ``tokenizers`` file, with truncation and padding disabled."""
    return json.dumps(
        json.loads(read_model_file(path)) | {"truncation": None, "padding": None}
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the result of ``read_tokenizer``, so executors do not need access to the file."""
    return spark.sparkContext.broadcast(read_tokenizer(path))


def create_task_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Create a tokenizer for a task, single-threaded by default. Its word cache is disabled, as it is never freed."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
        resize_cache(0)
    return tokenizer
