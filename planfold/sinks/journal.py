"""A commit log that records a job's completed work as sequentially numbered JSON files."""

import json

from planfold.errors import ConcurrentRunError
from planfold.storage import Location


class Journal:
    """An append-only log stored in a folder. `last` is the latest record, or None if empty."""

    def __init__(self, folder: Location):
        self._folder = folder
        latest_filename = folder.last_name("*.json")
        self._number = (
            int(latest_filename.removesuffix(".json")) if latest_filename else 0
        )
        self.last: dict | None = (
            json.loads((folder / latest_filename).read_text())
            if latest_filename
            else None
        )

    def append(self, record: dict) -> None:
        """Append a record.

        Raises `ConcurrentRunError` if another writer has appended since this journal was opened.
        """
        payload = json.dumps(record, indent=1, default=str)
        try:
            (self._folder / f"{self._number + 1:010}.json").create(payload)
        except FileExistsError as exc:
            raise ConcurrentRunError(
                f"another run has written to {self._folder.path}"
            ) from exc
        self._number += 1
        self.last = json.loads(payload)
