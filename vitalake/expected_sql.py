"""Independent DuckDB SQL reference queries that define the expected results for tests.

Each package stores them in its ``sql`` folder, one file per result. A file may select from the raw
tables and from other files, which it declares as dependencies in a ``-- Uses:`` line.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


class ExpectedSql:
    """SQL files from this library and any additional folders, indexed by name."""

    def __init__(self, *folders: Path) -> None:
        roots = (Path(__file__).parent, *folders)
        files = (file for root in roots for file in root.glob("*/sql/*.sql"))
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def text(self, name: str) -> str:
        """Return the contents of the named SQL file."""
        return self._texts[name]

    def steps(self, name: str) -> list[str]:
        """Return a query's transitive dependencies in topological order, ending with the query itself."""
        dependencies: dict[str, list[str]] = {}
        pending = [name]
        while pending:
            step = pending.pop()
            declarations = re.findall(
                r"^-- Uses: (.*)$", self._texts[step], re.MULTILINE
            )
            dependencies[step] = re.findall(r"\w+", " ".join(declarations))
            pending += [
                dependency
                for dependency in dependencies[step]
                if dependency not in dependencies
            ]
        return list(TopologicalSorter(dependencies).static_order())

    def statement(self, name: str) -> str:
        """Build a self-contained statement over the raw tables, with one CTE per step."""
        ctes = ",\n".join(
            f"{step} AS (\n{self._texts[step]})" for step in self.steps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
