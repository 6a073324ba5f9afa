"""What the jobs compute, stated a second time in plain DuckDB SQL over the input tables.

The statements lie in the ``sql`` folders beside the jobs, and the tests compare the two. They
favour the obvious over the scalable, and expect a UTC session. A first line ``-- uses: a, b``
lets a statement select from the results of others.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def statements(*more_folders: Path) -> dict[str, str]:
    """Every statement by name, with those that it uses put in front of it in a WITH clause."""
    folders = (*Path(__file__).parent.glob("*/sql"), *more_folders)
    paths = (path for folder in folders for path in folder.glob("*.sql"))
    texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}
    uses = {name: _parse_dependencies(text) for name, text in texts.items()}

    needs: dict[str, list[str]] = {}
    for name in TopologicalSorter(uses).static_order():
        inherited = (need for used in uses[name] for need in needs[used])
        needs[name] = [*dict.fromkeys(inherited), name]

    def complete(name: str) -> str:
        clauses = ",\n".join(f"{need} AS (\n{texts[need]})" for need in needs[name])
        return f"WITH {clauses}\nSELECT * FROM {name}"

    return {name: complete(name) for name in sorted(texts)}


def _parse_dependencies(text: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", text)
    return header[1].split(", ") if header else []
