"""A commit log of small, versioned JSON documents, the latest of which holds the current state."""

from __future__ import annotations

import json

from payglass.storage.folder import Folder


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same folder concurrently."""


class CommitLog:
    """Tracks which data in a folder is current. Only one job may write to it at a time."""

    def __init__(self, folder: Folder, initial: dict):
        self._folder = folder
        commits = folder.find("_commits/*.json")
        self.version = (
            int(commits[-1].removeprefix("_commits/").removesuffix(".json"))
            if commits
            else 0
        )
        self.state = initial | (json.loads(folder.read(commits[-1])) if commits else {})

    def commit(self, **changes) -> None:
        """Apply ``changes`` to the current state and commit the result as a new version."""
        state = self.state | changes
        if not self._folder.create(
            f"_commits/{self.version + 1:012d}.json", json.dumps(state).encode()
        ):
            raise ConcurrentWriteError(
                f"{self._folder.path} was changed by another job"
            )
        self.version, self.state = self.version + 1, state
