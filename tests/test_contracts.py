import json

import pytest

from marketlake.operators import contracts as C

ABSENT = object()


def good_value(f):
    """A value that a field's declared rules allow, made up for the test."""
    if f.enum:
        return f.enum[-1]
    if f.kind == "number":
        return f.minimum + 0.25 if f.minimum is not None else -3.5
    return {"time": "2031-02-03T04:05:06Z", "object": {"k": 1}, "string": "Q-7.X"}[f.kind]


def bad_values(f):
    """(value, label) for every rule that a field declares."""
    yield ABSENT, f"missing:{f.name}" if f.required else None
    if not f.nullable:
        yield None, f"{'missing' if f.required else 'type'}:{f.name}"
    yield "12" if f.kind == "number" else 12, f"type:{f.name}"
    if f.non_empty:
        yield "", f"empty:{f.name}"
    if f.pattern:
        yield "q 7", f"pattern:{f.name}"
    if f.enum:
        yield "none of them", f"enum:{f.name}"
    if f.kind == "time":
        yield "31 June", f"time:{f.name}"
    if f.minimum is not None:
        yield f.minimum - 0.5, f"range:{f.name}"
    if f.maximum is not None:
        yield f.maximum + 0.5, f"range:{f.name}"


def run(spark, contract, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset long, value string")
    return [r["violations"] for r in C.check(df, contract).orderBy("msg_offset").collect()]


@pytest.mark.parametrize("entity", list(C.CONTRACTS))
def test_each_declared_rule_fires_alone(spark, entity):
    contract = C.CONTRACTS[entity]
    record = {f.name: good_value(f) for f in contract.fields}
    cases = [(record, None), (record | {"surplus": 1}, "unknown_key:surplus")]
    for f in contract.fields:
        for value, label in bad_values(f):
            cases.append(({k: v for k, v in (record | {f.name: value}).items() if v is not ABSENT}, label))
    got = run(spark, contract, [json.dumps(r) for r, _ in cases])
    assert got == [[label] if label else [] for _, label in cases]


def test_labels_of_a_signal_written_by_hand(spark):
    text = '{"event_id": "", "symbol": "ok", "timestamp": "2031-02-03 04:05:06", "signal": "hold", "confidence": 2, "price": NaN}'
    assert run(spark, C.SIGNAL, [text]) == [
        ["empty:event_id", "enum:signal", "missing:strategy", "pattern:symbol", "range:confidence", "range:price"]]


def test_only_one_whole_object_is_well_formed(spark):
    whole = json.dumps({f.name: good_value(f) for f in C.TRADE.fields})
    texts = [whole + " ", whole + " xx", f"{whole},{whole}", f"[{whole}]", whole[:-9], "", "7"]
    assert run(spark, C.TRADE, texts) == [[], *[["malformed"]] * 6]


def test_typed_columns_only_when_valid(spark):
    whole = json.dumps({f.name: good_value(f) for f in C.TRADE.fields})
    df = spark.createDataFrame([(1, whole), (2, '{"trade_id": 5}')], "msg_offset long, value string")
    rows = C.check(df, C.TRADE).orderBy("msg_offset").collect()
    assert rows[0]["valid"] and rows[0]["price"] == 0.25 and rows[0]["timestamp"] is not None
    assert not rows[1]["valid"] and rows[1]["trade_id"] is None
