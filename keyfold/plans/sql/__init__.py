"""Reference SQL, in a dialect DuckDB runs, that states what some jobs return.

The stored tables are visible as views under their stored names.  A
statement may also read the shared building blocks kept in files whose name
starts with an underscore (``_merged_log.sql`` gives ``merged_log``, and so
on); :func:`load` adds each one it reads, and the ones those read, as common
table expressions, so every loaded statement runs on the stored tables
alone.  Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared building blocks, in the order they may depend on one another.
BLOCKS = ("merged_log", "fold_profiles", "join_profiles", "join_history", "requests_parsed", "requests_judged", "stored_profiles")


def _text(name: str) -> str:
    raw = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return "\n".join(line for line in raw.splitlines() if not line.lstrip().startswith("--")).strip()


def _uses(text: str, block: str) -> bool:
    return re.search(rf"\b{block}\b", text) is not None


def load(name: str) -> str:
    """The statement in ``<name>.sql``, self-contained."""
    body = _text(name)
    needed: list[str] = []
    pending = [body]
    while pending:
        text = pending.pop()
        for b in BLOCKS:
            if b not in needed and _uses(text, b):
                needed.append(b)
                pending.append(_text("_" + b))
    if not needed:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_text('_' + b)}\n)" for b in BLOCKS if b in needed)
    if re.match(r"(?i)^WITH\s", body):
        return "WITH " + ctes + ",\n" + body[4:].lstrip()
    return "WITH " + ctes + "\n" + body
