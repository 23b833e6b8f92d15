"""An append-only journal, stored as a directory of small JSON files numbered from 1."""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from feedwright.files import FileSystem


class EntryExistsError(RuntimeError):
    """Raised when another writer has already committed an entry with the same number."""


class Journal:
    """A sequence of write-once entries, each committed atomically by a file rename."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._files = FileSystem(spark, folder)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses binary search to avoid listing the directory."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def read(self, number: int) -> dict:
        """Read the entry with the given number."""
        return json.loads(self._files.read_bytes(self._path(number)))

    def write(self, number: int, entry: dict) -> None:
        """Write the entry atomically, raising ``EntryExistsError`` if its number is already in use."""
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}.pending"
        self._files.create(temp_path, json.dumps(entry).encode())
        if not self._files.rename(temp_path, self._path(number)):
            self._files.discard(temp_path)
            raise EntryExistsError(
                f"Entry {number} of {self.folder} was written by another run."
            )

    def _is_free(self, number: int) -> bool:
        return not self._files.is_file(self._path(number))

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"
