"""Typed access to members of JSON text, through Spark's VARIANT type.

Producers of the shop's JSON are lenient (numbers arrive as strings, fields
go missing, values are truncated), so each member is read with an explicit
type check instead of a fixed ``from_json`` schema, which would silently
coerce or drop values.  ``try_parse_json`` turns malformed text into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of JSON text, null when the text is not valid JSON."""
    return F.try_parse_json(text)


def kind(v: Column) -> Column:
    """Upper-case type name of a VARIANT value: OBJECT<..>, STRING, BIGINT, ..."""
    return F.schema_of_variant(v)


def member(v: Column, name: str) -> Column:
    """The member ``name`` of a VARIANT object (SQL NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def object_keys(text: Column) -> Column:
    """Member names of a JSON object given as text (null for non-objects)."""
    return F.json_object_keys(text)


# ----------------------------------------------------------- staged reads
#
# Reading many members with the helpers above repeats the member lookup and
# the type probe inside every test.  ``extract`` computes each member, then
# each member's type, then the typed value, in separate projections, so
# every lookup runs once per row.  The projections are written as SQL
# expressions, which keeps plan construction cheap for wide extractions.

_TYPED = ("string", "decimal", "whole", "instant", "variant")

# Shape of an ISO-8601 instant: a calendar date, a time of day, optional
# fraction and offset.  Bare numbers or dates are not instants.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
NUMBER_KIND_SQL = "({k} IN ('BIGINT','INT','SMALLINT','TINYINT','DOUBLE','FLOAT') OR {k} LIKE 'DECIMAL%')"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def typed_sql(member_col: str, kind_col: str, t: str) -> str:
    """SQL of a typed read of a member whose JSON type name is in ``kind_col``."""
    m, k = _q(member_col), _q(kind_col)
    if t == "string":
        return f"CASE WHEN {k} = 'STRING' THEN try_variant_get({m}, '$', 'string') END"
    if t in ("decimal", "whole"):
        num = NUMBER_KIND_SQL.format(k=k)
        d = f"CASE WHEN {num} OR {k} = 'STRING' THEN try_variant_get({m}, '$', 'decimal(38,18)') END"
        if t == "decimal":
            return d
        return f"CASE WHEN ({d}) = floor({d}) THEN try_cast(({d}) AS bigint) END"
    if t == "instant":
        text = f"try_variant_get({m}, '$', 'string')"
        return f"CASE WHEN {k} = 'STRING' AND {text} RLIKE '{ISO_INSTANT}' THEN try_cast({text} AS timestamp) END"
    return m


def extract(df, v_col: str, fields: list[tuple[str, str, str]], keep_kinds: bool = False):
    """Add typed columns for JSON members of the VARIANT column ``v_col``.

    ``fields`` holds ``(output name, member name, type)`` with type one of
    ``string``, ``decimal`` (numbers and numeric strings, decimal(38,18)),
    ``whole`` (whole numbers or such strings, bigint), ``instant``
    (ISO-8601 text) or ``variant`` (the raw member).  With ``keep_kinds``
    each field also gets ``<name>_kind``, its JSON type name.
    """
    for _, _, t in fields:
        if t not in _TYPED:
            raise ValueError(f"unknown member type {t!r}")
    base_cols = [_q(c) for c in df.columns]
    v = _q(v_col)
    staged = df.selectExpr(
        *base_cols, *[f"try_variant_get({v}, '$.{m}', 'variant') AS {_q('_m_' + o)}" for o, m, _ in fields]
    )
    staged = staged.selectExpr(
        "*", *[f"schema_of_variant({_q('_m_' + o)}) AS {_q('_k_' + o)}" for o, _, _ in fields]
    )
    out = []
    for o, _, t in fields:
        out.append(f"{typed_sql('_m_' + o, '_k_' + o, t)} AS {_q(o)}")
        if keep_kinds:
            out.append(f"{_q('_k_' + o)} AS {_q(o + '_kind')}")
    return staged.selectExpr(*base_cols, *out)
