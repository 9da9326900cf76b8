"""Conversations with tool calls as ordered, checked items of canonical JSON.

A call and its result are joined by the call's identifier. A result depends on
its call and a message on those before it, so placing each result right behind
its call orders a conversation topologically, whatever order a log has them in.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from operator import add, ge, gt, le, lt, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a value of each JSON type begins in a variant's schema.
TYPES = {
    "string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT|DECIMAL\\(\\d+,0\\)",
    "number": "BIGINT|DECIMAL|DOUBLE|FLOAT", "array": "ARRAY", "object": "OBJECT", "null": "VOID",
}


#: Keywords of a schema that don't limit values.
NOTES = {"$comment", "$id", "$schema", "default", "deprecated", "description", "examples", "format", "readOnly", "title",
         "writeOnly"}
CHECKED = {"additionalProperties", "allOf", "anyOf", "const", "enum", "exclusiveMaximum", "exclusiveMinimum", "items", "maxItems",
           "maxLength", "maximum", "minItems", "minLength", "minimum", "oneOf", "pattern", "properties", "required", "type"}


def _equals(value: Column, kind: Column, wanted: object) -> Column:
    """Whether a variant is the wanted JSON value; 1 and 1.0 are the same."""
    if isinstance(wanted, (int, float)) and not isinstance(wanted, bool):
        return kind.rlike(f"^({TYPES['number']})") & (F.try_variant_get(value, "$", "double") == float(wanted))
    return F.to_json(value) == F.to_json(F.parse_json(F.lit(json.dumps(wanted))))


def _problems(schema: Mapping | bool, value: Column, at: str = "") -> Column:
    """What is wrong with a variant, as an array of short texts; ``at`` is its place in the arguments."""
    if isinstance(schema, bool):
        return F.array(*([] if schema else [F.lit(f"{at or 'value'} is not allowed")])).cast("array<string>")
    unknown = sorted(set(schema) - NOTES - CHECKED)
    if unknown:
        raise ValueError(f"schema keywords that can't be checked: {', '.join(unknown)}")
    name, kind = at or "value", F.schema_of_variant(value)
    found, inner = [], []

    types = schema.get("type", [])
    types = [types] if isinstance(types, str) else types
    if types:
        found.append(F.when(~kind.rlike(f"^({'|'.join(TYPES[t] for t in types)})"), f"{name} is not of type {' or '.join(types)}"))
    for word in sorted({"const", "enum"} & schema.keys()):
        choices = schema[word] if word == "enum" else [schema[word]]
        fits = reduce(or_, (_equals(value, kind, x) for x in choices), F.lit(False))
        found.append(F.when(~fits, f"{name} is not one of {json.dumps(choices, ensure_ascii=False)}"))

    number = F.when(kind.rlike(f"^({TYPES['number']})"), F.try_variant_get(value, "$", "double"))
    length = F.length(F.when(kind == "STRING", F.try_variant_get(value, "$", "string")))
    items = F.when(kind.startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
    size = F.when(items.isNotNull(), F.size(items))
    for word, measure, breaks, text in (
            ("minimum", number, lt, "is less than"), ("maximum", number, gt, "is more than"),
            ("exclusiveMinimum", number, le, "is not more than"), ("exclusiveMaximum", number, ge, "is not less than"),
            ("minLength", length, lt, "is shorter than"), ("maxLength", length, gt, "is longer than"),
            ("minItems", size, lt, "has fewer items than"), ("maxItems", size, gt, "has more items than")):
        if word in schema:
            found.append(F.when(breaks(measure, F.lit(schema[word])), f"{name} {text} {schema[word]}"))
    if "pattern" in schema:
        text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        found.append(F.when(~text.rlike(schema["pattern"]), f"{name} doesn't match {schema['pattern']}"))
    if "items" in schema:
        inner.append(F.array_distinct(F.flatten(F.transform(items, lambda x: _problems(schema["items"], x, f"{at}[]")))))

    fields = F.when(kind.startswith("OBJECT"), F.try_variant_get(value, "$", "map<string,variant>"))
    keys, properties, dot = F.map_keys(fields), schema.get("properties", {}), f"{at}." if at else ""
    for key in sorted(schema.get("required", ())):
        found.append(F.when(~F.array_contains(keys, key), f"{dot}{key} is missing"))
    for key, rule in sorted(properties.items()):
        inner.append(F.when(F.array_contains(keys, key), _problems(rule, F.try_element_at(fields, F.lit(key)), f"{dot}{key}")))
    more = schema.get("additionalProperties", True)
    extra = F.array_sort(F.array_except(keys, F.array(*map(F.lit, properties)).cast("array<string>")))
    if more is False:
        inner.append(F.when(F.size(extra) > 0, F.array(F.concat(
            F.lit(f"unknown{' in ' * bool(at)}{at}: "), F.array_join(extra, ", ")))))
    elif more is not True:
        inner.append(F.array_distinct(F.flatten(F.transform(
            extra, lambda key: _problems(more, F.try_element_at(fields, key), f"{dot}*")))))

    inner += [_problems(x, value, at) for x in schema.get("allOf", ())]
    for word, fits in (("anyOf", lambda n: n > 0), ("oneOf", lambda n: n == 1)):
        if word in schema:
            n = reduce(add, ((F.size(_problems(x, value, at)) == 0).cast("int") for x in schema[word]))
            found.append(F.when(~fits(n), f"{name} doesn't fit {word}"))
    none = F.array().cast("array<string>")
    own = F.array_compact(F.array(*found)) if found else none
    return F.concat(own, *(F.coalesce(x, none) for x in inner))


def check_arguments(name: Column, text: Column, tools: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call's arguments; null if nothing is.

    ``tools`` maps a tool's name to the JSON schema of its arguments. Nested objects
    and items of arrays are checked as well. A schema with a keyword that can't be
    checked, such as ``$ref``, is an error.
    """
    arguments, keys = F.try_parse_json(text), F.json_object_keys(text)
    found = F.array(F.lit("unknown tool"))
    for tool, schema in tools.items():
        found = F.when(name == tool, _problems(schema, arguments)).otherwise(found)
    found = F.when(arguments.isNull() | keys.isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(found)
    return F.when(F.size(found) > 0, F.array_join(found, "; "))


def format_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Links, orders, checks and serialises the items of conversations.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (array of ``id``, ``name`` and ``arguments``, a JSON text) and, for a result
    of role ``tool``, ``tool_call_id``. Each message, call and result is an item
    of its own. Returns ``conv_id``, ``place`` (sorts a conversation's items),
    ``kind`` (``message``, ``call``, ``result``), ``call_id``, ``problem`` (null if
    there is none) and ``item``: JSON with sorted keys and without spaces.

    A result without a call keeps its turn and is marked, as is a call without a
    result. Of calls with one identifier the first is linked and the others are marked;
    several results of a call follow it in their order. Missing
    identifiers link nothing. Arguments that can't be parsed stay as text.
    """
    result = F.coalesce(F.col("role") == "tool", F.lit(False))
    calls = (messages.where(~result).select("conv_id", "turn", F.posexplode("tool_calls").alias("n", "call"))
             .select("conv_id", "turn", "n", F.col("call.id").alias("call_id"), "call.name", "call.arguments"))
    first = (calls.where("call_id is not null").groupBy("conv_id", "call_id")
             .agg(F.min(F.struct("turn", "n")).alias("first")))
    results = messages.where(result).select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), "text")
    answered = results.select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))

    def place(turn: Column | str, call: Column, after: Column) -> Column:
        return F.struct(F.col(turn).alias("turn") if isinstance(turn, str) else turn.alias("turn"),
                        call.cast("int").alias("call"), after.cast("long").alias("after")).alias("place")

    none = F.lit(None).cast("string")
    said = messages.where(~result).select(
        "conv_id", place("turn", F.lit(0), F.lit(None)), F.lit("message").alias("kind"), none.alias("call_id"),
        none.alias("problem"), F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("item"))

    linked = first.join(answered, ["conv_id", "call_id"], "left")
    again = F.col("first") != F.struct("turn", "n")
    problem = F.concat_ws("; ", F.when(again, "identifier is used before"), F.when(F.col("answered").isNull(), "no result"),
                          check_arguments(F.col("name"), F.col("arguments"), tools))
    parsed = F.try_parse_json("arguments")
    fields = [F.col("call_id").alias("id"), F.col("name"), F.lit("assistant").alias("role")]
    made = calls.join(linked, ["conv_id", "call_id"], "left").select(
        "conv_id", place("turn", F.col("n") + 1, F.lit(None)), F.lit("call").alias("kind"), "call_id",
        F.when(problem != "", problem).alias("problem"),
        F.when(parsed.isNull(), F.to_json(F.struct("arguments", *fields)))
        .otherwise(F.to_json(F.struct(parsed.alias("arguments"), *fields))).alias("item"))

    owner = F.col("first.turn")
    returned = results.join(first, ["conv_id", "call_id"], "left").select(
        "conv_id", place(F.coalesce(owner, "turn"), F.coalesce(F.col("first.n") + 1, F.lit(0)), F.col("turn")),
        F.lit("result").alias("kind"), "call_id", F.when(owner.isNull(), "no call").alias("problem"),
        F.to_json(F.struct(F.col("text").alias("content"), F.lit("tool").alias("role"),
                           F.col("call_id").alias("tool_call_id"))).alias("item"))
    return said.unionByName(made).unionByName(returned)
