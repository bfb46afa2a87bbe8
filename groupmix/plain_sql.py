"""Load the reference ``.sql`` queries that define each job's result in plain DuckDB SQL.

The queries read the input tables and are written for clarity, not scale. A first line
``-- uses: a, b`` makes the results of ``a.sql`` and ``b.sql`` available as CTEs with those names.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def load_sql(name: str, search_dir: Path = _PACKAGE_DIR) -> str:
    """Load ``<name>.sql`` from anywhere under ``search_dir`` as one self-contained statement."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, root: Path) -> None:
        (path,) = root.rglob(f"{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip(), _PACKAGE_DIR)
        ctes.setdefault(cte_name, sql)

    add_cte(name, search_dir)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
