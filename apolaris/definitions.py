"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition is stored in the ``sql`` directory next to its job. It specifies the expected result without
optimising for scale, and the tests validate the Spark job against it. A ``-- uses: a, b`` header on the first line
includes other definitions as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

DEFINITIONS_DIR = Path(__file__).parent

_WHITESPACE_PATTERN = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_STRIP_SQL = (
    f"regexp_replace(@, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"
)

# Macros that a definition can apply to a column. @ is the placeholder for the column name.
SQL_MACROS = {
    "STRIPPED": _STRIP_SQL,
    "CLEANED": f"upper(replace({_STRIP_SQL}, 'ß', 'SS'))",
    "VALID_DATE": (
        "CASE WHEN regexp_full_match(@, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(@, '0000') "
        "THEN try_strptime(@, '%d/%m/%Y')::DATE END"
    ),
}


def load_definition(name: str, *extra_dirs: Path) -> str:
    """Load the named definition from the package or ``extra_dirs`` as a complete SQL statement."""
    return build_statement(f"-- uses: {name}\nSELECT * FROM {name}", *extra_dirs)


def build_statement(sql: str, *extra_dirs: Path) -> str:
    """Build a standalone statement over the source tables, inlining dependencies as CTEs and expanding macros."""
    sql_files = {
        path.stem: path
        for directory in (DEFINITIONS_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def collect_ctes(name: str, text: str) -> None:
        header = re.match(r"-- uses: (.*)\n", text)
        for dependency in header[1].split(", ") if header else []:
            collect_ctes(dependency, sql_files[dependency].read_text(encoding="utf-8"))
        ctes.setdefault(name, text[header.end() if header else 0 :])

    collect_ctes("result", sql)
    statement = (
        "WITH "
        + ",\n".join(f"{name} AS (\n{text})" for name, text in ctes.items())
        + "\nSELECT * FROM result"
    )
    macro_pattern = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)")
    return macro_pattern.sub(
        lambda match: SQL_MACROS[match[1]].replace("@", match[2]), statement
    )
