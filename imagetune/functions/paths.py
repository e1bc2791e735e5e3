"""Column functions that extract metadata from image file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract

SPLITS = ("train", "valid", "test")

# Labelled images are named NNN_NNNN.jpg and class folders NNN.name, where NNN is the class label.
LABELLED_FILE_PATTERN = r".+/([0-9]{3})_[0-9]{4}\.jpg"
CLASS_FOLDER_PATTERN = r"(?s)/([0-9]{3})\.(?=.)([^/]*)(/?)"


def extract_label(path: Column, pattern: str = LABELLED_FILE_PATTERN) -> Column:
    """Return the pattern's first capture group as an integer, or null unless the entire path matches."""
    return regexp_extract(path, rf"(?d)\A(?:{pattern})\z", 1).try_cast("int")


def extract_split(path: Column) -> Column:
    """Return the third segment of ``<collection>/<upload>/<split>/...``, or null if it is not a known split."""
    return nullif(
        regexp_extract(path, rf"\A[^/]*/[^/]*/({'|'.join(SPLITS)})/", 1), lit("")
    )


def is_hidden(path: Column) -> Column:
    """Check whether any path segment starts with a dot or an underscore."""
    return path.rlike(r"(\A|/)[._]")


def in_class_folder(path: Column, pattern: str = CLASS_FOLDER_PATTERN) -> Column:
    return path.rlike(pattern)
