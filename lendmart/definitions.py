"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each ``<package>/sql/<name>.sql`` file defines one result over the input tables. It assumes the
default run time and is not optimized for scale. The tests compare each job with its definition.
A file may select from other definitions by name and may use the `MACROS`. Macro arguments must not
contain parentheses or commas.
"""

import re
from pathlib import Path

_SPACE = r"[\t-\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DAY = r"\d{4}-\d\d-\d\d"
_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

MACROS = {
    "valid_date": f"if(regexp_full_match($1, '{_DAY}') AND $1 >= '0001', try($1::DATE), NULL)",
    "valid_timestamp": f"if(regexp_full_match($1, '{_DAY} {_TIME}') AND $1 >= '0001',"
    " try($1::TIMESTAMP), NULL)",
    # Whole days from $1 to the date $2, or to the timestamp $3 if $2 is null.
    "whole_days": "floor((epoch(coalesce($2, $3::TIMESTAMP)) - epoch($1)) / 86400)::INT",
    # $1 is the status, $2 the return date and $3 the due date.
    "overdue": "if($1 = 'Overdue' OR $1 = 'Returned' AND $2 > $3, 1, 0)",
    # Round the double's shortest decimal representation, so 1.005 becomes 1.01.
    "half_up": "round(($1)::VARCHAR::DECIMAL(38, 20), $2)::DOUBLE",
    "white_space": f"'{_SPACE}'",
    "strip_space": f"regexp_replace($1, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
    "tidy_text": f"trim(regexp_replace($1, '{_SPACE}+', ' ', 'g'), ' .')",
    # DuckDB's `lower` misses two Unicode special cases: dotted capital I and word-final sigma.
    "full_lower": r"lower(regexp_replace(replace($1, 'İ', 'i' || chr(775)),"
    r" '([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g'))",
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_MACRO_CALL = re.compile(rf"\b({'|'.join(MACROS)})\(([^()]*)\)")


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named definition as a single statement that depends only on the input tables."""
    return build_standalone_sql(_read_sql(name))


def build_standalone_sql(statement: str) -> str:
    """Prepend the definitions that ``statement`` depends on as CTEs, and expand macros."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(statement, dependencies)
    if dependencies:
        ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
        statement = f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
    return _MACRO_CALL.sub(_expand_macro, statement)


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _collect_dependencies(statement: str, dependencies: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in _SQL_FILES and name not in dependencies:
            sql = _read_sql(name)
            _collect_dependencies(sql, dependencies)
            dependencies[name] = sql


def _expand_macro(call: re.Match[str]) -> str:
    arguments = [argument.strip() for argument in call[2].split(",")]
    return re.sub(
        r"\$(\d)", lambda match: arguments[int(match[1]) - 1], MACROS[call[1]]
    )
