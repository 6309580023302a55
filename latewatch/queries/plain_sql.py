"""What the queries compute, stated a second time as plain DuckDB SQL for the tests to compare with.

Each statement is a file in `sql/`. A first line such as `-- uses: geo_by_zip, geo_by_state` names the
other statements that it reads as if they were tables.
"""

from __future__ import annotations

from importlib.resources import files

USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """The names of all statements."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in (files(__package__) / "sql").iterdir()
    )


def build_statement(name: str) -> str:
    """One self-contained statement over the input tables."""
    steps: dict[str, str] = {}

    def include(step: str) -> None:
        text = (files(__package__) / "sql" / f"{step}.sql").read_text(encoding="utf-8")
        if text.startswith(USES_DIRECTIVE):
            for used in text.splitlines()[0].removeprefix(USES_DIRECTIVE).split(","):
                include(used.strip())
        steps.setdefault(step, text)

    include(name)
    return (
        "WITH "
        + ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
        + f"\nSELECT * FROM {name}"
    )
