"""JSON Schema validation as a column expression over Spark's ``variant`` type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    left,
    lit,
    map_entries,
    map_keys,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_NODES_SCHEMA = "array<struct<path: string, value: variant, schema: variant>>"


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate a variant against a schema given as JSON text, and return the sorted ``keyword:path`` violations.

    Supports ``type``, ``enum``, ``minimum``, ``maximum``, ``required``, ``properties``,
    ``additionalProperties`` and ``items``; other keywords are ignored. Traversal is breadth-first, one
    level per step. The schema's object count bounds its depth and sets the number of steps, so
    arbitrary nesting is supported.
    """

    def visit_level(state: Column, _: Column) -> Column:
        children = flatten(transform(state.nodes, _child_nodes))
        return _traversal_state(
            children,
            concat(state.found, flatten(transform(state.nodes, _node_violations))),
        )

    initial_state = _traversal_state(
        array(_make_node(lit("$"), value, try_parse_json(schema))), array()
    )
    return aggregate(
        split(schema, r"\{"),
        initial_state,
        visit_level,
        lambda state: sort_array(state.found),
    )


def _traversal_state(nodes: Column, violations: Column) -> Column:
    return struct(
        nodes.cast(_NODES_SCHEMA).alias("nodes"),
        violations.cast("array<string>").alias("found"),
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _object_members(value: Column, path: str = "$") -> Column:
    return try_variant_get(value, path, "map<string, variant>")


def _child_nodes(node: Column) -> Column:
    """Return a node for each object member or array element that has a subschema."""
    properties = _object_members(node.schema, "$.properties")
    additional_properties = try_variant_get(
        node.schema, "$.additionalProperties", "variant"
    )
    items = try_variant_get(node.schema, "$.items", "variant")
    members = transform(
        map_entries(_object_members(node.value)),
        lambda member: _make_node(
            concat_ws(".", node.path, member.key),
            member.value,
            coalesce(try_element_at(properties, member.key), additional_properties),
        ),
    )
    elements = transform(
        try_variant_get(node.value, "$", "array<variant>"),
        lambda element, index: _make_node(
            format_string("%s[%d]", node.path, index), element, items
        ),
    )
    return F.filter(
        coalesce(members, elements, array()), lambda child: child.schema.isNotNull()
    )


def _type_names(json_text: Column) -> Column:
    """Infer the JSON Schema types of a value from its JSON text."""
    first_char = left(json_text, lit(1))
    names = when(first_char.isin("t", "f"), lit(["boolean"]))
    for prefix, name in {
        "{": "object",
        "[": "array",
        '"': "string",
        "n": "null",
    }.items():
        names = names.when(first_char == prefix, lit([name]))
    return names.when(
        json_text.try_cast("double") % 1 == 0, lit(["number", "integer"])
    ).otherwise(lit(["number"]))


def _node_violations(node: Column) -> Column:
    def get_keyword(name: str, data_type: str) -> Column:
        return try_variant_get(node.schema, f"$.{name}", data_type)

    json_text = to_json(node.value)
    allowed_types = coalesce(
        get_keyword("type", "array<string>"), split(get_keyword("type", "string"), ",")
    )
    checks = {
        "unexpected": ~try_variant_get(node.schema, "$", "boolean"),
        "type": ~arrays_overlap(allowed_types, _type_names(json_text)),
        "enum": ~exists(
            get_keyword("enum", "array<variant>"),
            lambda choice: to_json(choice) == json_text,
        ),
        "minimum": get_keyword("minimum", "double") > json_text.try_cast("double"),
        "maximum": get_keyword("maximum", "double") < json_text.try_cast("double"),
    }
    violations = array(
        *(
            when(failed, concat(lit(f"{name}:"), node.path))
            for name, failed in checks.items()
        )
    )
    missing_keys = array_except(
        get_keyword("required", "array<string>"), map_keys(_object_members(node.value))
    )
    required_violations = transform(
        missing_keys, lambda key: format_string("required:%s.%s", node.path, key)
    )
    return concat(
        F.filter(violations, lambda x: x.isNotNull()),
        coalesce(required_violations, array()),
    )
