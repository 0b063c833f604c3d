"""Strict reading of JSON message payloads.

``from_json`` into a typed struct ignores unknown keys and turns the number 5
into the string "5", so contracts read payloads as variants instead: every
field keeps its JSON type, explicit nulls stay apart from missing keys, and a
``NaN`` number is kept so that range rules can reject it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
#: An object with a control character as its key, which no record has.
_END = '{"\\u001e":0}'


def parse_object(value: Column) -> Column:
    """``map<string, variant>`` of a JSON object's fields; null when not an object.

    The parser stops where a value ends, so the text is read as the first of two items of
    a list. Anything after the object breaks the list, or ends it before the second item.
    """
    parsed = F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit(f",{_END}]")), "variant", _OPTIONS)
    items = F.try_variant_get(parsed, "$", "array<map<string,variant>>")
    whole = lambda x: (F.size(x) == 2) & F.map_contains_key(F.get(x, F.lit(1)), F.lit("\x1e"))
    # named once in a lambda, so that the text is parsed once
    return F.transform(F.array(items), lambda x: F.when(whole(x), F.get(x, F.lit(0))))[0]


def field(obj: Column, key: str) -> Column:
    """The variant of one field, null when the key is absent."""
    return F.element_at(obj, F.lit(key))


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _kind_from_type(t: Column) -> Column:
    return (F.when(t == "MISSING", F.lit("missing"))
            .when(t == "VOID", F.lit("null"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def stage_fields(df: DataFrame, value_col: str, keys, obj_name: str = "__obj",
                 only_when: dict[str, Column] | None = None) -> DataFrame:
    """Parse the payload once and add, per key, staged columns: the variant
    (``__v_k``), its JSON kind (``__k_k``), its text when a string (``__s_k``)
    and its double when a number (``__n_k``).

    Each stage is its own projection, so the parse and the type of each field
    are computed once per row however many rules read them. ``only_when`` maps
    a key to the rows that need it; elsewhere the key is left unstaged (null).
    """
    only_when = only_when or {}
    parsed = df.select("*", parse_object(F.col(value_col)).alias(obj_name))

    def pick(k: str) -> Column:
        v = field(F.col(obj_name), k)
        return F.when(only_when[k], v) if k in only_when else v

    parsed = parsed.select("*", *[pick(k).alias(f"__v_{k}") for k in keys])
    typed = parsed.select("*", *[F.coalesce(F.schema_of_variant(F.col(f"__v_{k}")), F.lit("MISSING"))
                                 .alias(f"__t_{k}") for k in keys])
    kinds = typed.select("*", *[_kind_from_type(F.col(f"__t_{k}")).alias(f"__k_{k}") for k in keys])
    return kinds.select(
        "*",
        *[F.when(F.col(f"__k_{k}") == "string", F.try_variant_get(F.col(f"__v_{k}"), "$", "string"))
          .alias(f"__s_{k}") for k in keys],
        *[F.when(F.col(f"__k_{k}") == "number", F.try_variant_get(F.col(f"__v_{k}"), "$", "double"))
          .alias(f"__n_{k}") for k in keys],
    )


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a generator so that later filters on parsed fields stay
    above it.

    The optimizer pushes a filter below projections by inlining the aliases it
    references; on parsed payloads that re-evaluates the whole parse once per
    reference. A filter is never pushed below a generator's output, so parsing
    happens once per row and the filter runs on its results.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
