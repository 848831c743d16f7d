"""SQL expressions that coerce the text of a JSON value to its column type.

A plain cast is too permissive for loading: it accepts padding, ``+1``, ``NaN`` and ``1d``, and
overflows ``1e999`` to infinity. The expressions handle common formats with cheap checks and fall
back to regular expressions only for uncommon ones.
"""

INTEGER_TYPES = frozenset({"smallint", "int", "bigint"})

_JSON_NUMBER = r"r'\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z'"
_PLAIN_INTEGER = r"r'\A-?(?:0|[1-9][0-9]*)(?:\.0+)?\z'"


def build_coercion_sql(text_sql: str, data_type: str) -> str:
    """Build a SQL expression that coerces ``text_sql`` to ``data_type``.

    Numeric types yield null unless the text is a JSON number within range. Integer types accept
    only integral values, in any notation: ``12``, ``12.0`` or ``1.2e1``.
    """
    if data_type == "string":
        return text_sql
    if data_type not in INTEGER_TYPES:
        numeric_cast = f"try_cast({text_sql} AS {data_type})"
        is_valid = (
            f"{text_sql} RLIKE {_JSON_NUMBER} AND abs({numeric_cast}) < double('inf')"
        )
        return f"if({is_valid}, {numeric_cast}, NULL)"
    integer_cast = f"try_cast({text_sql} AS {data_type})"
    return f"""CASE
        WHEN coalesce({text_sql}, '') = '' THEN NULL
        WHEN NOT contains({text_sql}, '.') AND string({integer_cast}) = {text_sql} THEN {integer_cast}
        ELSE transform(array({text_sql}), number -> {_build_integer_cast_sql("number", data_type)})[0]
    END"""


def _build_integer_cast_sql(number_sql: str, data_type: str) -> str:
    """Build SQL that casts a JSON number to an integer only if no significant digits are lost."""
    significant_digits = f"btrim(regexp_replace({number_sql}, '[eE].*|[.]', ''), '-0')"
    rounded = f"try_cast({number_sql} AS decimal(38, 0))"
    # The magnitude check prevents extreme exponents from reaching decimal arithmetic.
    return f"""CASE
        WHEN {number_sql} RLIKE {_PLAIN_INTEGER}
            THEN try_cast(substring_index({number_sql}, '.', 1) AS {data_type})
        WHEN NOT {number_sql} RLIKE {_JSON_NUMBER} THEN NULL
        WHEN {significant_digits} = '' THEN CAST(0 AS {data_type})
        WHEN abs(double({number_sql})) < 1 OR abs(double({number_sql})) > 1e19 THEN NULL
        WHEN {significant_digits} = btrim(string({rounded}), '-0') THEN try_cast({rounded} AS {data_type})
    END"""
