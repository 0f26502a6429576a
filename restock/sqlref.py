"""Reference SQL kept beside the queries it describes.

Some reports have a plain-SQL statement of what they return, written for an
embedded SQL engine over the same tables registered as views under their table
names.  Tests run both and compare.  A `-- include: NAME` line pulls in the
shared common-table-expression fragment `NAME.sql` (sales lines, item entries).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _find(name: str) -> Path:
    hits = list(_ROOT.rglob(f"{name}.sql"))
    if len(hits) != 1:
        raise KeyError(f"reference SQL {name!r}: found {len(hits)} files")
    return hits[0]


def reference_sql(name: str) -> str:
    text = _find(name).read_text()
    out = []
    for line in text.splitlines():
        if line.startswith("-- include:"):
            out.append(reference_sql(line.split(":", 1)[1].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    """Names of the reports with reference SQL (fragments start with an underscore)."""
    return sorted(p.stem for p in _ROOT.rglob("*.sql") if not p.stem.startswith("_"))
