"""A commit log of completed writes that lets an interrupted job recover its progress."""

from pyspark.sql import SparkSession

from ordermason.sources import files

JOURNAL_FOLDER = "_journal"


class Journal:
    """A log of numbered JSON entries in ``<folder>/_journal``; the latest holds the current state.

    Supports one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/{JOURNAL_FOLDER}"
        self._newest_seen: dict = {}

    def entry(self, number: int) -> dict:
        """Read the entry with the given ``number``. Numbering starts at 1; entry 0 is empty."""
        return files.read_json(self._spark, self._path(number)) if number else {}

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        # Streams add an entry per batch, so only list the folder when the cached entry is stale.
        if files.exists(
            self._spark, self._path(self._newest_seen.get("number", 0) + 1)
        ):
            (latest_path,) = files.glob_paths(
                self._spark, f"{self._folder}/*.json", last=1
            )
            self._newest_seen = files.read_json(self._spark, latest_path)
        return self._newest_seen

    def add(self, previous: dict, changes: dict) -> dict:
        """Append ``previous`` merged with ``changes``; fail if it is no longer the latest entry."""
        entry = {**previous, **changes, "number": previous.get("number", 0) + 1}
        files.write_json(self._spark, self._path(entry["number"]), entry)
        self._newest_seen = entry
        return entry

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
