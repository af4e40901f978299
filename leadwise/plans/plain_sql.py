"""Reference implementations of the queries in plain DuckDB SQL, used to verify the Spark results.

Each `.sql` file next to the queries defines a relation of the same name. It can read the raw
tables, other files' relations, `typed_<table>` (values parsed with the shared rules) and
`current_<table>` (deduplicated to the latest row per key). The SQL favours simple formulations,
such as a single window over all of an item's rows, and shares no logic with the Spark code.
"""

import re
from collections.abc import Mapping
from pathlib import Path

from leadwise.sources.schemas import TABLES, Field

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"
_DATE_PATTERN = r"\d{4}|-\d\d?-\d\d?|/\d\d?/\d\d?"


def _strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _clean_text_sql(raw: str) -> str:
    return f"if(lower({_strip_sql(raw)}) IN ('', 'nan'), NULL, {_strip_sql(raw)})"


def _normalize_key_sql(raw: str) -> str:
    before_dot = f"split_part({_clean_text_sql(raw)}, '.', 1)"
    return f"nullif({_strip_sql(before_dot)}, '')"


def _date(text: str, month_day_pattern: str = _DATE_PATTERN) -> str:
    date_text = rf"regexp_extract({text}, '^((?:19|20|21)\d\d(?:{month_day_pattern}))(\.0)?( |$)', 1)"
    return f"try_strptime({date_text}, ['%Y%m%d', '%Y-%m-%d', '%Y/%m/%d'])::DATE"


# Macros available to the `.sql` files. Each takes a single column.
_SQL_MACROS = {
    "without_parentheses": lambda name: _strip_sql(
        f"regexp_replace({name}, '[()（）]', '', 'g')"
    ),
    "loose_key": _normalize_key_sql,
    "loose_sequence": lambda raw: (
        f"repeat('0', 4 - length({_normalize_key_sql(raw)})) || {_normalize_key_sql(raw)}"
    ),
    "loose_date": lambda raw: _date(_normalize_key_sql(raw), r"\d{4}$"),
    "rule_lead": lambda quantity: (
        f"least(greatest(ceil(coalesce(promised_median, 0)) + {quantity} // 10, 1), 90)::INT"
    ),
}


def _cast_field_sql(field: Field) -> str:
    name = field.name
    text = _clean_text_sql(field.name)
    if field.type == "double":
        return f"CASE WHEN isfinite({name}) THEN {name} END"
    if field.type != "string":
        return name
    if name == "work_order" or name.endswith(("_type", "_no", "_seq")):
        return rf"nullif(regexp_replace({text}, '\.0$', ''), '')"
    if name == "holiday" or name.endswith(("_date", "_start", "_end")):
        return _date(text)
    if name.endswith("_days"):
        return rf"nullif(regexp_extract({text}, '^[+-]?\d+(\.\d+)?$'), '')::DOUBLE"
    return text


def load_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Return each relation's SELECT statement by name, from this package and `extra_dirs`."""
    definitions = {}
    for name, table in TABLES.items():
        columns = ", ".join(
            f"{_cast_field_sql(field)} AS {field.name}" for field in table.fields
        )
        definitions[f"typed_{name}"] = f"SELECT {columns} FROM {name}"
        if table.key:
            definitions[f"current_{name}"] = (
                f"SELECT * FROM typed_{name} "
                f"WHERE {' AND '.join(f'{column} IS NOT NULL' for column in table.key)} "
                f"QUALIFY row_id = max(row_id) OVER (PARTITION BY {', '.join(table.key)})"
            )
    for sql_dir in (Path(__file__).parent, *extra_dirs):
        definitions |= {
            path.stem: path.read_text("utf-8")
            for path in sorted(sql_dir.rglob("*.sql"))
        }
    return definitions


def build_statement(name: str, definitions: Mapping[str, str] | None = None) -> str:
    """Build a standalone query for a relation over the raw tables, with its dependencies as CTEs."""
    definitions = definitions or load_definitions()
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[relation]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = f"{relation} AS (\n{definitions[relation].strip()}\n)"

    add_cte(name)
    sql = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
    macro_pattern = rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)"
    return re.sub(macro_pattern, lambda match: _SQL_MACROS[match[1]](match[2]), sql)
