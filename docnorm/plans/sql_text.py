"""Fragments of DuckDB SQL shared by the expected-result queries that accompany the jobs.

The expected-result queries compute the same results as the Spark jobs directly from
the exported tables (registered as views under their names), sharing no code with
them; the tests compare the two.
"""

from __future__ import annotations

# ISO-8601 instant as in docnorm.functions.times.parse_instant: 'T' or one space,
# optional fraction, optional Z or +-HH:mm; no zone means UTC.  Yields TIMESTAMP (UTC).
_INSTANT_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"


def instant(col: str) -> str:
    """DuckDB expression: ``col`` read as a UTC instant, NULL when it does not qualify."""
    fixed = rf"regexp_replace(regexp_replace({col}, '^(.{{10}}) ', '\1T'), '(\.\d{{6}})\d+', '\1')"
    zoned = rf"CASE WHEN regexp_matches({col}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {fixed} ELSE {fixed} || '+00:00' END"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_INSTANT_RE}') "
        f"THEN timezone('UTC', try_cast({zoned} AS TIMESTAMPTZ)) END)"
    )


def fixed_time(col: str) -> str:
    """DuckDB expression: ``col`` in the fixed yyyy-MM-ddTHH:mm:ss.SSS form (1-3 digits) as UTC."""
    return (
        rf"(CASE WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{1,3}}') "
        f"THEN try_cast({col} AS TIMESTAMP) END)"
    )


def plate(col: str) -> str:
    return f"upper(regexp_replace({col}, '\\s+', '', 'g'))"


def tag(col: str) -> str:
    return f"nullif(upper(trim({col}, ' \t\n\r')), '')"


def clean(col: str) -> str:
    return f"upper(trim({col}, ' \t\n\r'))"


# Per id the row with the largest _ts (rows tied on both are copies).
CURRENT_PASSAGES = "(SELECT * FROM passages QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ts DESC) = 1)"

# Denials with repeated ids counted once.
UNIQUE_DENIALS = "(SELECT * FROM denials QUALIFY row_number() OVER (PARTITION BY id) = 1)"


def utc_date(expr: str) -> str:
    return f"CAST({expr} AS DATE)"
