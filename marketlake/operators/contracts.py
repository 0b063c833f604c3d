"""Message contracts: one declarative rule set per entity.

Each contract names its keys, their JSON types, whether they are required and
which value rules apply. From it we derive both the typed columns of a valid
record and a ``violations`` array naming every broken rule, so that every kind
of bad record can be told apart and dead-lettered with its reason.

Labels: ``malformed`` (payload is not a JSON object, reported alone),
``unknown_key:K``, ``missing:K`` (absent, or null where required), ``type:K``
(wrong JSON type, or an explicit null where not allowed), ``empty:K``,
``pattern:K``, ``enum:K``, ``range:K`` (out of bounds or not finite) and
``time:K`` (text that is not a time).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.functions import jsonfields as J
from marketlake.functions.time import parse_time


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # string, number, time or object
    required: bool = True
    nullable: bool = False
    non_empty: bool = False
    pattern: str | None = None
    enum: tuple[str, ...] | None = None
    minimum: float | None = None
    maximum: float | None = None


@dataclass(frozen=True)
class Contract:
    entity: str
    fields: tuple[Field, ...]

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)


def _symbol() -> Field:
    return Field("symbol", "string", pattern=S.SYMBOL_PATTERN)


TICK = Contract("tick", (
    Field("event_id", "string", non_empty=True),
    _symbol(),
    Field("timestamp", "time"),
    Field("ingestion_timestamp", "time"),
    Field("price", "number", minimum=0.0),
    Field("volume", "number", required=False, nullable=True, minimum=0.0),
    Field("bid", "number", required=False, nullable=True, minimum=0.0),
    Field("ask", "number", required=False, nullable=True, minimum=0.0),
    Field("source", "string", non_empty=True),
))

CANDLE = Contract("candle", (
    Field("event_id", "string", non_empty=True),
    _symbol(),
    Field("interval", "string", enum=S.INTERVALS),
    Field("timestamp", "time"),
    Field("open", "number", minimum=0.0),
    Field("high", "number", minimum=0.0),
    Field("low", "number", minimum=0.0),
    Field("close", "number", minimum=0.0),
    Field("volume", "number", minimum=0.0),
    Field("source", "string", enum=S.CANDLE_SOURCES),
    Field("created_at", "time"),
    Field("reconciliation_status", "string", required=False, enum=S.STATUSES),
))

SIGNAL = Contract("signal", (
    Field("event_id", "string", non_empty=True),
    _symbol(),
    Field("timestamp", "time"),
    Field("strategy", "string", non_empty=True),
    Field("signal", "string", enum=("BUY", "SELL", "HOLD")),
    Field("confidence", "number", minimum=0.0, maximum=1.0),
    Field("price", "number", minimum=0.0),
    Field("features", "object", required=False),
    Field("expected_holding_period", "string", required=False),
))

ORDER = Contract("order", (
    Field("order_id", "string", non_empty=True),
    _symbol(),
    Field("timestamp", "time"),
    Field("side", "string", enum=("BUY", "SELL")),
    Field("quantity", "number", minimum=0.0),
    Field("order_type", "string", enum=("MARKET", "LIMIT", "STOP")),
    Field("limit_price", "number", required=False, nullable=True, minimum=0.0),
    Field("status", "string", enum=("PENDING", "FILLED", "CANCELLED", "REJECTED")),
    Field("strategy", "string", required=False),
))

TRADE = Contract("trade", (
    Field("trade_id", "string", non_empty=True),
    Field("order_id", "string", non_empty=True),
    _symbol(),
    Field("timestamp", "time"),
    Field("side", "string", enum=("BUY", "SELL")),
    Field("quantity", "number", minimum=0.0),
    Field("price", "number", minimum=0.0),
    Field("commission", "number", required=False, nullable=True, minimum=0.0),
))

POSITION = Contract("position", (
    _symbol(),
    Field("quantity", "number"),
    Field("average_entry_price", "number", minimum=0.0),
    Field("current_price", "number", minimum=0.0),
    Field("unrealized_pnl", "number"),
    Field("updated_at", "time"),
))

CONTRACTS = {c.entity: c for c in (TICK, CANDLE, SIGNAL, ORDER, TRADE, POSITION)}

# Which contract a topic's messages follow; any other topic carries candles.
TOPIC_ENTITY = {
    S.TICK_TOPIC: "tick",
    S.SIGNAL_TOPIC: "signal",
    S.ORDER_TOPIC: "order",
    S.TRADE_TOPIC: "trade",
    S.POSITION_TOPIC: "position",
}

_JSON_KIND = {"string": "string", "time": "string", "number": "number", "object": "object"}


def _kind_col(name: str) -> str:
    return f"__k_{name}"


def _var_col(name: str) -> str:
    return f"__v_{name}"


def with_fields(df: DataFrame, contract: Contract, value_col: str = "value") -> DataFrame:
    """Parse the payload once and stage each contract field's variant, kind and values."""
    return J.stage_fields(df, value_col, contract.keys)


def _field_rules(f: Field) -> list[Column]:
    kind = F.col(_kind_col(f.name))
    absent = kind.isin("missing", "null")
    rules: list[Column] = []
    if f.required:
        rules.append(F.when(absent, F.lit(f"missing:{f.name}")))
    elif not f.nullable:
        rules.append(F.when(kind == "null", F.lit(f"type:{f.name}")))
    expected = _JSON_KIND[f.kind]
    rules.append(F.when(~absent & (kind != expected), F.lit(f"type:{f.name}")))
    if expected == "string":
        text = F.col(f"__s_{f.name}")
        is_text = kind == "string"
        if f.non_empty:
            rules.append(F.when(is_text & (F.length(text) == 0), F.lit(f"empty:{f.name}")))
        if f.pattern:
            rules.append(F.when(is_text & ~text.rlike(f.pattern), F.lit(f"pattern:{f.name}")))
        if f.enum:
            rules.append(F.when(is_text & ~text.isin(*f.enum), F.lit(f"enum:{f.name}")))
        if f.kind == "time":
            rules.append(F.when(is_text & parse_time(text).isNull(), F.lit(f"time:{f.name}")))
    elif expected == "number":
        x = F.col(f"__n_{f.name}")
        bad = ~J.is_finite(x)
        if f.minimum is not None:
            bad = bad | (x < F.lit(f.minimum))
        if f.maximum is not None:
            bad = bad | (x > F.lit(f.maximum))
        rules.append(F.when((kind == "number") & bad, F.lit(f"range:{f.name}")))
    return rules


def violations(contract: Contract) -> Column:
    """Sorted labels of every rule the staged record breaks (see ``with_fields``)."""
    rules: list[Column] = []
    for f in contract.fields:
        rules.extend(_field_rules(f))
    known = F.array(*[F.lit(k) for k in contract.keys])
    unknown = F.transform(
        F.filter(F.map_keys(F.col("__obj")), lambda k: ~F.array_contains(known, k)),
        lambda k: F.concat(F.lit("unknown_key:"), k),
    )
    found = F.array_sort(F.concat(F.array_compact(F.array(*rules)), unknown))
    return F.when(F.col("__obj").isNull(), F.array(F.lit("malformed"))).otherwise(found)


def typed_value(f: Field, value_col: str = "value") -> Column:
    """Typed value of one field, before any validity masking. An object field
    keeps its compact JSON text in the payload's own key order."""
    if f.kind == "string":
        return F.col(f"__s_{f.name}")
    if f.kind == "time":
        return parse_time(F.col(f"__s_{f.name}"))
    if f.kind == "number":
        return F.col(f"__n_{f.name}")
    return F.when(F.col(_kind_col(f.name)) == "object", F.get_json_object(F.col(value_col), f"$.{f.name}"))


def check(df: DataFrame, contract: Contract, value_col: str = "value") -> DataFrame:
    """Adds ``violations``, ``valid`` and one typed column per field (null unless valid)."""
    staged = with_fields(df, contract, value_col)
    staged = staged.withColumn("violations", violations(contract))
    valid = F.size("violations") == 0
    typed = [F.when(valid, typed_value(f, value_col)).alias(f.name) for f in contract.fields]
    keep = [c for c in df.columns if c not in contract.keys]
    return J.fence(staged.select(*keep, "violations", valid.alias("valid"), *typed))


def split_rejects(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows and rejected rows of a checked batch.

    Persist or checkpoint ``checked`` first: a filter on the rule result is
    otherwise pushed through the rule projections, inlining every rule."""
    return checked.filter("valid"), checked.filter("NOT valid")
