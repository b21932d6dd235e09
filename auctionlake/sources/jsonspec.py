"""Strict JSON shape checks compiled to Spark SQL over VARIANT values.

A body is parsed once with try_parse_json. A spec states, per field, whether
it is required and which JSON type it must have. Each declared object is cast
once to a struct whose fields are VARIANT values (absent -> NULL, JSON null ->
variant null, not an object -> NULL struct), so every check afterwards is a
cheap struct-field test. Whole numbers are JSON integer literals within
0..4294967295 (the wire's unsigned 32-bit counters).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UINT_MAX = 4294967295


@dataclass(frozen=True)
class Str:
    required: bool = False


@dataclass(frozen=True)
class UInt:
    required: bool = False


@dataclass(frozen=True)
class Obj:
    fields: dict = field(default_factory=dict)
    required: bool = False


@dataclass(frozen=True)
class Arr:
    """An array; with an element spec every element must be such an object."""
    element: Obj | None = None
    required: bool = False


def _ddl(spec: Obj) -> str:
    return "struct<" + ", ".join(f"`{name}`: variant" for name in spec.fields) + ">"


def _cast_object(x: str, spec: Obj) -> str:
    return f"try_variant_get({x}, '$', '{_ddl(spec)}')"


def _absent(x: str) -> str:
    return f"({x} IS NULL OR is_variant_null({x}))"


def _any(parts: list[str]) -> str:
    parts = [p for p in parts if p and p != "false"]
    return "(" + " OR ".join(parts) + ")" if parts else "false"


def _scalar_wrong(x: str, spec) -> str:
    present = f"NOT {_absent(x)}"
    if isinstance(spec, Str):
        return f"({present} AND schema_of_variant({x}) <> 'STRING')"
    value = f"try_variant_get({x}, '$', 'bigint')"
    ok = f"(schema_of_variant({x}) = 'BIGINT' AND {value} BETWEEN 0 AND {UINT_MAX})"
    return f"({present} AND NOT {ok})"


class _Compiler:
    """Turns a spec into helper columns plus two SQL predicates: missing and wrong."""

    def __init__(self, prefix: str):
        self.prefix = prefix
        self.columns: list[tuple[str, str]] = []
        self._ids = count()

    def _new(self, sql: str) -> str:
        name = f"{self.prefix}{next(self._ids)}"
        self.columns.append((name, sql))
        return name

    def obj(self, struct_col: str, spec: Obj) -> tuple[str, str]:
        """Predicates for the fields of an object already cast to struct_col."""
        missing, wrong = [], []
        for name, sub in spec.fields.items():
            x = f"{struct_col}.`{name}`"
            if sub.required:
                missing.append(_absent(x))
            if isinstance(sub, (Str, UInt)):
                wrong.append(_scalar_wrong(x, sub))
            elif isinstance(sub, Obj):
                inner = self._new(_cast_object(x, sub))
                m, w = self.obj(inner, sub)
                wrong.append(f"(NOT {_absent(x)} AND {inner} IS NULL)")
                missing.append(f"({inner} IS NOT NULL AND {m})" if m != "false" else "false")
                wrong.append(f"({inner} IS NOT NULL AND {w})" if w != "false" else "false")
            elif isinstance(sub, Arr):
                arr = f"try_variant_get({x}, '$', 'array<variant>')"
                if sub.element is None:
                    wrong.append(f"(NOT {_absent(x)} AND {arr} IS NULL)")
                    continue
                items = self._new(f"transform({arr}, e -> {_cast_object('e', sub.element)})")
                m, w = self.element(sub.element)
                wrong.append(f"(NOT {_absent(x)} AND {items} IS NULL)")
                wrong.append(f"coalesce(exists({items}, i -> i IS NULL OR {w}), false)")
                if m != "false":
                    missing.append(f"coalesce(exists({items}, i -> i IS NOT NULL AND {m}), false)")
        return _any(missing), _any(wrong)

    def element(self, spec: Obj) -> tuple[str, str]:
        """Predicates on one array element i (a struct of variants); nested objects inline."""
        missing, wrong = [], []
        for name, sub in spec.fields.items():
            x = f"i.`{name}`"
            if sub.required:
                missing.append(_absent(x))
            if isinstance(sub, (Str, UInt)):
                wrong.append(_scalar_wrong(x, sub))
            elif isinstance(sub, Obj):
                inner = _cast_object(x, sub)
                sub_missing = _any([_absent(f"{inner}.`{n}`") for n, s in sub.fields.items()
                                    if s.required])
                sub_wrong = _any([_scalar_wrong(f"{inner}.`{n}`", s) for n, s in sub.fields.items()])
                wrong.append(f"(NOT {_absent(x)} AND ({inner} IS NULL OR {sub_wrong}))")
                if sub_missing != "false":
                    missing.append(f"(NOT {_absent(x)} AND {inner} IS NOT NULL AND {sub_missing})")
            elif isinstance(sub, Arr):
                arr = f"try_variant_get({x}, '$', 'array<variant>')"
                wrong.append(f"(NOT {_absent(x)} AND {arr} IS NULL)")
        return _any(missing), _any(wrong)


def with_reason(df: DataFrame, body: str, parsed: str, spec: Obj, prefix: str,
                null_reason: str | None = None) -> DataFrame:
    """Adds `reason`: the first failing check, or NULL when the body is accepted.

    Reasons, in order: failed_fetch (NULL body, when null_reason is given),
    bad_json (not exactly one JSON object), missing_field, wrong_type.
    Helper columns start with prefix and are dropped again.
    """
    comp = _Compiler(prefix)
    top = comp._new(_cast_object(parsed, spec))
    missing, wrong = comp.obj(top, spec)
    for name, sql in comp.columns:
        df = df.withColumn(name, F.expr(sql))
    whole_object = f"({body} RLIKE '\\\\}}[ \\\\t\\\\n\\\\r]*\\\\z')"
    cases = []
    if null_reason:
        cases.append(f"WHEN {body} IS NULL THEN '{null_reason}'")
    cases.append(f"WHEN {parsed} IS NULL OR {top} IS NULL OR NOT {whole_object} THEN 'bad_json'")
    cases.append(f"WHEN {missing} THEN 'missing_field'")
    cases.append(f"WHEN {wrong} THEN 'wrong_type'")
    df = df.withColumn("reason", F.expr("CASE " + " ".join(cases) + " END"))
    return evaluated_once(df.drop(*[name for name, _ in comp.columns]))


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows behind a Generate node.

    Filters on the columns above it are not pushed below it, so the optimizer
    cannot copy the check expressions into a filter and evaluate them twice.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
