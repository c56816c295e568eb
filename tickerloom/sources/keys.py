"""The sequence that allocates a table's surrogate keys."""

from __future__ import annotations

from typing import NamedTuple

from tickerloom.sources.files import Files


class ConcurrentWriteError(OSError):
    """Another job wrote to the same table concurrently. Nothing was published, so the job is safe to retry."""


class SequencePosition(NamedTuple):
    """Sequence state: the highest key, the rewrite count, the last `batch` to allocate keys and its `base` offset."""

    last_id: int = 0
    rewrites: int = 0
    base: int = 0
    batch: str = ""


class KeySequence:
    """A position stored as the name of the single empty file in `folder`. Only one concurrent rename can succeed."""

    def __init__(self, files: Files, folder: str):
        self._files, self._folder = files, folder
        self.position = self._read()

    def move_to(self, position: SequencePosition) -> None:
        if self._read() != self.position:
            raise ConcurrentWriteError(
                f"Another job has drawn keys from {self._folder}; restart this one after it."
            )
        if self.position is None:
            self._files.write_new_text(self._path(position), "")
        elif position != self.position:
            self._files.move(self._path(self.position), self._path(position))
        self.position = position

    def _read(self) -> SequencePosition | None:
        filename = next(self._files.children(self._folder), None)
        if filename is None:
            return None
        *numeric_fields, batch = filename.split("_", 3)
        return SequencePosition(*map(int, numeric_fields), batch)

    def _path(self, position: SequencePosition) -> str:
        return f"{self._folder}/{'_'.join(map(str, position))}"
