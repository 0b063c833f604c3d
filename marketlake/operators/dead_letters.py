"""Mends rejected messages that are broken only in form."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions import jsonfields as J
from marketlake.operators.contracts import CONTRACTS

_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _keys_by_entity(entity: Column, kind: str | None = None) -> Column:
    """The field names of the entity's contract, or only those of one kind."""
    names = F.lit(None).cast("array<string>")
    for name, contract in CONTRACTS.items():
        keys = [F.lit(f.name) for f in contract.fields if kind in (None, f.kind)]
        names = F.when(entity == name, F.array(*keys).cast("array<string>")).otherwise(names)
    return names


def mend(value: Column, entity: Column) -> Column:
    """The message text with its form mended; null if it isn't a JSON object.

    Unknown keys are dropped, a string that is exactly a JSON number becomes one where the
    contract wants a number, and a symbol loses surrounding spaces and lower-case letters.
    Nothing is guessed: missing or odd values stay as they are.
    """
    known, numbers = _keys_by_entity(entity), _keys_by_entity(entity, "number")

    def text(key: Column, field: Column) -> Column:
        kind = F.schema_of_variant(field)
        string = F.when(kind == "STRING", F.try_variant_get(field, "$", "string"))
        number = F.when(kind.isin("DOUBLE", "FLOAT"), F.try_variant_get(field, "$", "double"))
        symbol = F.translate(F.trim(string), ascii_lowercase, ascii_uppercase)
        return (F.when(F.array_contains(numbers, key) & string.rlike(_NUMBER), string)
                .when((key == "symbol") & string.isNotNull(), F.btrim(F.to_json(F.array(symbol)), F.lit("[]")))
                .when(~J.is_finite(number), number.cast("string"))  # JSON text would quote it
                .otherwise(F.to_json(field)))

    kept = F.filter(F.map_entries(J.parse_object(value)), lambda e: F.array_contains(known, e["key"]))
    fields = F.transform(kept, lambda e: F.concat(F.lit('"'), e["key"], F.lit('":'), text(e["key"], e["value"])))
    return F.concat(F.lit("{"), F.array_join(fields, ","), F.lit("}"))
