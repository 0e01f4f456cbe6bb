"""Filesystem-backed fake Redis client. Each host is a directory, each hash a subdirectory, and each entry a file."""

from pathlib import Path


class FolderClient:
    def __init__(self, host: str) -> None:
        self._folder = Path(host)
        if not self._folder.is_dir():
            raise ConnectionError(f"{host} is down")

    def hset(self, name: str, mapping: dict[str, str]) -> None:
        (self._folder / name).mkdir(exist_ok=True)
        for key, value in mapping.items():
            (self._folder / name / key).write_text(value)

    def hdel(self, name: str, *keys: str) -> None:
        for key in keys:
            (self._folder / name / key).unlink(missing_ok=True)

    def hscan_iter(self, name: str, count: int) -> list[tuple[str, str]]:
        """Return every entry twice, since a real HSCAN may return duplicates."""
        return 2 * [
            (entry.name, entry.read_text()) for entry in (self._folder / name).glob("*")
        ]

    def close(self) -> None:
        pass
