"""Helpers for batching input and testing restarts and crash recovery in streaming jobs."""

import math
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from operator import itemgetter
from pathlib import Path

from tests.support.awkward import awkward_tables


def split_into_batches(
    table: str, num_batches: int, order_by: tuple[str, ...] = ()
) -> list[tuple[dict, ...]]:
    """Split an edge-case table into `num_batches` batches, sorted by `order_by` if given and shuffled otherwise."""
    rows = awkward_tables()[table]
    rows = (
        sorted(rows, key=itemgetter(*order_by))
        if order_by
        else random.Random(num_batches).sample(rows, len(rows))
    )
    return list(batched(rows, math.ceil(len(rows) / num_batches)))


def delete_last_commits(checkpoints: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(checkpoints.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(
            (entry for entry in commit_dir.iterdir() if entry.name.isdigit()),
            key=lambda entry: int(entry.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zeros so that reads fail. The block must not delete any of them."""
    contents = {path: path.read_bytes() for path in files}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert path.exists()
        path.write_bytes(content)


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each non-hidden Parquet file under `directory`, keyed by relative path."""
    mtimes = {
        path.relative_to(directory): path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
    }
    return {
        path: mtime
        for path, mtime in mtimes.items()
        if not any(part.startswith("_") for part in path.parts)
    }
