"""Reference implementations of the jobs in DuckDB SQL. The tests compare job output against them.

Each statement lives in a ``sql`` folder next to the code it describes and is named after what it computes. It
reads the tables of an extract as views and declares dependencies on other statements in a leading ``-- uses:`` line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


class SqlStatementCatalog(Mapping[str, str]):
    """SQL statements from the package and any extra folders, by name, with their dependencies inlined as CTEs."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._texts = {
            path.stem: path.read_text("utf-8")
            for folder in folders
            for path in folder.rglob("*.sql")
        }

    def __getitem__(self, name: str) -> str:
        ctes = [
            f"{cte_name} AS (\n{_USES_PATTERN.sub('', self._texts[cte_name])})"
            for cte_name in dict.fromkeys(self._needed(name))
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def __iter__(self) -> Iterator[str]:
        return iter(self._texts)

    def __len__(self) -> int:
        return len(self._texts)

    def _needed(self, name: str) -> Iterator[str]:
        if uses_match := _USES_PATTERN.match(self._texts[name]):
            for dependency in uses_match[1].split(", "):
                yield from self._needed(dependency)
        yield name
