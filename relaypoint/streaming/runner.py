"""Run streaming queries and keep their folders apart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery


def await_all(*queries: StreamingQuery, timeout: float | None = None) -> None:
    """Wait for ``availableNow`` queries to finish; rethrow their failures."""
    for q in queries:
        q.awaitTermination(timeout)
        err = q.exception()
        if err is not None:
            raise err


@dataclass(frozen=True)
class Branch:
    """One consumer of a topic: its transform, output folder and checkpoint."""

    name: str
    transform: object
    path: str
    checkpoint: str


def check_branches(branches) -> None:
    """Refuse branches that share a checkpoint or an output folder.

    Two queries on one checkpoint corrupt each other's offsets, and two sinks on
    one folder mix their commit logs.
    """
    seen = {}
    for b in branches:
        for role, p in (("checkpoint", b.checkpoint), ("output", b.path)):
            norm = p.rstrip("/")
            if norm in seen:
                raise ValueError(f"branch {b.name} shares its {role} folder {p} with {seen[norm]}")
            seen[norm] = b.name
        if b.checkpoint.rstrip("/").startswith(b.path.rstrip("/") + "/") or b.path.rstrip("/").startswith(
            b.checkpoint.rstrip("/") + "/"
        ):
            raise ValueError(f"branch {b.name} nests its checkpoint and output folders")


def overlaps(a: str, b: str) -> bool:
    """Whether one path is inside the other (or they are the same)."""
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)
