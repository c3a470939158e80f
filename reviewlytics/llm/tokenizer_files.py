"""Client-side tokenizer loading. Executors receive objects built from the file, never its path."""

import os

from pyspark.sql import SparkSession

from reviewlytics.errors import ConfigurationError
from reviewlytics.sources import files

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(name: str) -> str:
    """Resolve a file name against the client's ``TOKENIZER_DIR`` environment variable."""
    folder = os.environ.get(_TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"Set {_TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return files.join(
        folder if "://" in folder else f"file://{os.path.abspath(folder)}", name
    )


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from any file system accessible to Spark."""
    files.require(spark, path, "the tokenizer")
    return files.read_bytes(spark, path)
