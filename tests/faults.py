"""Fault injection helpers."""

from pathlib import Path


def fail_once(monkeypatch, store_type: type, method: str, on: object) -> None:
    """Simulate a storage outage by raising OSError from the next call to `method` on the store `on`."""
    original = getattr(store_type, method)
    pending_errors = [OSError("storage is unavailable")]

    def flaky_method(store, *args, **kwargs):
        if store is on and pending_errors:
            raise pending_errors.pop()
        return original(store, *args, **kwargs)

    monkeypatch.setattr(store_type, method, flaky_method)


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete each checkpoint's latest commit file to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(checkpoint_dir).rglob("commits"):
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
