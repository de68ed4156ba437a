"""The parsing rules of this package as DuckDB expressions.

The ``queries_sql`` modules use them to state each query's result a second time, in plain SQL and
without regard to scale, so that the tests can compare the two.
"""

_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"


def epoch_micros(text: str) -> str:
    """Microseconds since 1970 of valid ISO-8601 text, else null."""
    return rf"""CASE WHEN {text} NOT LIKE '0000%' AND regexp_full_match({text},
            '\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_MINUTE})?')
        THEN epoch_us(try_cast(left({text}, 19) AS TIMESTAMP))
            + rpad(regexp_extract({text}, '\.(\d+)', 1), 6, '0')::BIGINT
            - CASE {text}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END * 60000000
                * coalesce(try_cast({text}[-5:-4] AS BIGINT) * 60
                           + try_cast({text}[-2:] AS BIGINT), 0)
        END"""


def decimal_number(text: str) -> str:
    """The finite number in ASCII decimal text, else null."""
    number = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite({number}) THEN {number} END"""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """A quotient of integers to two decimals, with halves away from zero."""
    return f"""(sign({numerator}) * ((abs({numerator})::HUGEINT * 200 + {denominator})
        // (2 * {denominator})))::DOUBLE / 100"""


def json_of_type(text: str, kind: str) -> str:
    """The text as JSON if it is an ``OBJECT`` or an ``ARRAY``, as ``kind`` says, else null."""
    return f"""CASE WHEN json_valid({text})
        THEN CASE WHEN json_type({text}) = '{kind}' THEN {text}::JSON END END"""


def with_json_body(table: str) -> str:
    """A message table with ``body``, its value as a JSON object or null."""
    return f"SELECT *, {json_of_type('message_value', 'OBJECT')} AS body FROM {table}"


def has_non_null_field(field: str) -> str:
    """Whether ``body`` has the field with a value other than null."""
    return f"coalesce(json_type(body, '$.{field}') <> 'NULL', false)"


def _extract_typed_field(field: str, kinds: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{field}') IN ({kinds})
        THEN try_cast(json_extract_string(body, '$.{field}') AS {sql_type}) END"""


def string(field: str) -> str:
    """A field of ``body`` if it is a JSON string."""
    return _extract_typed_field(field, "'VARCHAR'", "VARCHAR")


def integer(field: str, sql_type: str = "BIGINT") -> str:
    """A field of ``body`` if it is a JSON integer that fits ``sql_type``."""
    return _extract_typed_field(field, "'BIGINT', 'UBIGINT'", sql_type)


def number(field: str) -> str:
    """A field of ``body`` if it is a JSON number."""
    return _extract_typed_field(field, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def words(text: str) -> str:
    """The runs of characters between Unicode white space."""
    return rf"regexp_extract_all({text}, '[^\t-\r\x{{85}}\pZ]+')"
