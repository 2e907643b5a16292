"""Format tool-calling chats using only built-in Spark functions.

Chat rows have ``conv_id``, ``turn``, ``role`` and ``text`` columns. A row that calls tools lists them in
``tool_calls`` as a JSON string::

    [{"id": "b", "name": "book", "arguments": {"seats": 2}, "depends_on": ["a"]}]

``arguments`` may also be a JSON-encoded string. A tool result row references its call in
``tool_call_id``. Tool definitions have ``name`` and ``parameters`` (a JSON Schema) columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    parse_json,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from doortally.llm.json_schema import find_schema_violations
from doortally.operators.joins import join_dimension
from doortally.operators.layout import with_columns_once
from doortally.sources.scratch import materialize

_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_CALL_KEY = ["conv_id", "call_id"]
_SORT_LAST = 2**63 - 1
_TURNS_PER_SLICE = 1024


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return a row per message: ``conv_id``, 0-based ``position``, canonical ``json``, ``n_calls`` and ``problems``.

    Messages are ordered by turn. The calls within a message are sorted topologically by dependency, and
    their results follow the message in the same order, regardless of where they were logged. Canonical
    JSON has sorted keys, no extra whitespace and no null fields outside arguments.

    Invalid rows are flagged, not dropped. ``problems`` lists ``malformed_calls``, ``missing_id``,
    ``duplicate_id``, ``unanswered``, ``dependency_cycle``, ``unmet_dependency`` (on an unknown or later
    call), ``unknown_tool``, ``malformed_arguments``, ``orphan_result``, ``duplicate_result`` and schema
    violations. Calls in or downstream of a cycle sort last; a result that does not match exactly one
    call stays at its own turn.

    Rows are deduplicated, and those with a null ``conv_id`` are dropped. Null turns sort last, ties are
    broken by row hash, and a null role or text is omitted from the JSON. Input without the two tool
    columns is treated as plain chat; other columns are ignored. If a tool has multiple schemas, the
    lexicographically smallest is used.
    """
    messages = _prepare_messages(turns)
    metadata = materialize(messages.drop("role", "text").distinct())
    calls = materialize(_validate_calls(metadata, tools))
    links = materialize(_join_calls_to_results(calls, metadata))
    with_sort_keys = materialize(
        _assign_sort_keys(metadata, _group_calls_by_message(calls, links), links)
    )

    contents = (
        messages.select("message", "role", "text").repartition("message").distinct()
    )
    message = struct(
        col("text").alias("content"),
        col("name"),
        col("role"),
        col("call_id").alias("tool_call_id"),
        transform("calls", lambda call: parse_json(call)).alias("tool_calls"),
    )
    return contents.join(_assign_positions(with_sort_keys), "message").select(
        "conv_id",
        "position",
        _to_json(message).alias("json"),
        coalesce(array_size("calls"), lit(0)).alias("n_calls"),
        "problems",
    )


def format_chats(
    turns: DataFrame, tools: DataFrame, max_messages: int = 1024
) -> DataFrame:
    """Aggregate linked messages into ``{"messages":[...]}`` documents with counts and distinct ``problems``.

    Returns one row per ``conv_id`` and 0-based ``part``. Chats longer than ``max_messages`` span multiple parts.
    """
    linked = link_tool_calls(turns, tools)
    ordered_json = sort_array(collect_list(struct("position", "json"))).json
    return linked.groupBy("conv_id", expr(f"position DIV {max_messages} AS part")).agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit('{"messages":['), array_join(ordered_json, ","), lit("]}")).alias(
            "json"
        ),
    )


def _to_json(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "true"})


def _collect_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _sort_key(level: Column, index: Column) -> Column:
    """Build a sort key that orders a message (level -1) before the results of its calls."""
    return struct(
        "turn", "message", level.cast("long").alias("level"), index.alias("index")
    )


def _prepare_messages(turns: DataFrame) -> DataFrame:
    calls, call_id = (
        col(name) if name in turns.columns else lit(None)
        for name in ("tool_calls", "tool_call_id")
    )
    messages = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_SORT_LAST)).alias("turn"),
        "role",
        "text",
        calls.cast("string").alias("tool_calls"),
        call_id.cast("string").alias("call_id"),
    )
    return messages.withColumn("message", md5(_to_json(struct(*messages.columns))))


def _parse_calls() -> Column:
    return from_json("tool_calls", _CALLS_SCHEMA, {"allowSingleQuotes": "false"})


def _dependency_levels(dependencies: Column) -> Column:
    """Compute each call's topological depth from the indices of its dependencies; null in or downstream of a cycle."""

    def update_levels(levels: Column, _: Column) -> Column:
        def compute_level(indices: Column) -> Column:
            upstream_levels = transform(indices, lambda index: get(levels, index))
            return when(
                forall(upstream_levels, isnotnull),
                coalesce(array_max(upstream_levels) + 1, lit(0)),
            )

        return when(
            exists(levels, isnull), transform(dependencies, compute_level)
        ).otherwise(levels)

    return aggregate(
        dependencies,
        array_repeat(lit(None).cast("int"), size(dependencies)),
        update_levels,
    )


def _validate_calls(metadata: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call with its topological sort key and the problems detectable before linking."""

    def get_dependency_indices(call: Column) -> Column:
        indices = transform(
            call.depends_on,
            lambda dep_id: (array_position("calls.id", dep_id) - 1).cast("int"),
        )
        return coalesce(F.filter(indices, lambda index: index >= 0), array())

    parsed = with_columns_once(
        metadata.filter(col("tool_calls").isNotNull()), calls=_parse_calls()
    )
    with_dependencies = with_columns_once(
        parsed, waits=transform("calls", get_dependency_indices)
    )
    with_levels = with_columns_once(
        with_dependencies, levels=_dependency_levels(col("waits"))
    )
    calls = with_levels.select(
        "conv_id",
        "turn",
        "message",
        "levels",
        posexplode("calls").alias("index", "call"),
    )
    calls = calls.select(
        "conv_id",
        "turn",
        "message",
        "index",
        get("levels", "index").alias("level"),
        "call.*",
    )

    schemas = materialize(
        tools.groupBy("name").agg(
            coalesce(F.min("parameters"), lit("{}")).alias("schema")
        )
    )
    parsed_arguments = try_parse_json(coalesce("arguments", lit("{}")))
    with_schemas = with_columns_once(
        join_dimension(calls, schemas, ["name"], "left"), value=parsed_arguments
    )
    problems = _collect_flags(
        missing_id=isnull("id"),
        dependency_cycle=isnull("level"),
        unknown_tool=isnull("schema"),
        malformed_arguments=isnull("value"),
    )
    violations = coalesce(find_schema_violations(col("value"), col("schema")), array())
    arguments = coalesce("value", col("arguments").cast("variant"))
    return with_schemas.select(
        "conv_id",
        col("id").alias("call_id"),
        "name",
        "depends_on",
        _sort_key(coalesce("level", lit(_SORT_LAST)), col("index")).alias("place"),
        _to_json(struct(arguments.alias("arguments"), "id", "name")).alias("json"),
        concat(problems, violations).alias("problems"),
    )


def _join_calls_to_results(calls: DataFrame, metadata: DataFrame) -> DataFrame:
    """Hash-join calls and results on call id. Both sides are pre-aggregated, so reused ids cannot fan out."""
    call_counts = calls.groupBy(*_CALL_KEY).agg(
        count("*").alias("n_made"), F.min(struct("place", "name")).alias("call")
    )
    result_counts = metadata.groupBy(*_CALL_KEY).agg(count("*").alias("n_results"))
    call_counts, result_counts = (
        df.filter(col("call_id").isNotNull()) for df in (call_counts, result_counts)
    )
    return call_counts.join(
        result_counts.hint("shuffle_hash"), _CALL_KEY, "full"
    ).fillna(0, ["n_made", "n_results"])


def _group_calls_by_message(calls: DataFrame, links: DataFrame) -> DataFrame:
    linked = join_dimension(calls, links, _CALL_KEY, "left")
    link_problems = _collect_flags(
        duplicate_id=col("n_made") > 1, unanswered=col("n_results") == 0
    )
    flagged_calls = linked.select(
        "place", "json", concat("problems", link_problems).alias("problems")
    )

    deps = join_dimension(
        calls.select("conv_id", "place", explode("depends_on").alias("call_id")),
        links,
        _CALL_KEY,
        "left",
    )
    is_forward_ref = "call.place > place AND call.place.message != place.message"
    unmet_deps = deps.filter(f"call IS NULL OR {is_forward_ref}").select(
        "place", lit(["unmet_dependency"]).alias("problems")
    )
    return (
        flagged_calls.unionByName(unmet_deps, allowMissingColumns=True)
        .groupBy("place.message")
        .agg(
            array_compact(sort_array(collect_list(struct("place", "json"))).json).alias(
                "calls"
            ),
            flatten(collect_list("problems")).alias("problems"),
        )
    )


def _assign_sort_keys(
    metadata: DataFrame, calls: DataFrame, links: DataFrame
) -> DataFrame:
    is_result = col("call_id").isNotNull()
    results = join_dimension(metadata.filter(is_result), links, _CALL_KEY)
    messages = results.unionByName(
        metadata.filter(~is_result), allowMissingColumns=True
    ).join(calls, "message", "left")
    matched_call = when(col("n_made") == 1, col("call"))
    problems = _collect_flags(
        malformed_calls=col("tool_calls").isNotNull() & _parse_calls().isNull(),
        orphan_result=col("n_made") == 0,
        duplicate_result=col("n_results") > 1,
    )
    return messages.select(
        "conv_id",
        "message",
        "call_id",
        "calls",
        matched_call["name"].alias("name"),
        coalesce(matched_call["place"], _sort_key(lit(-1), lit(-1))).alias("place"),
        "turn",
        sort_array(array_union(problems, coalesce("problems", array()))).alias(
            "problems"
        ),
    )


def _assign_positions(messages: DataFrame) -> DataFrame:
    """Number rows within each slice of turns and add the slice offset, to avoid sorting a huge chat in one task."""
    sliced = messages.withColumn("slice", expr(f"place.turn DIV {_TURNS_PER_SLICE}"))
    offset = F.sum("count").over(Window.partitionBy("conv_id").orderBy("slice")) - col(
        "count"
    )
    slice_offsets = (
        sliced.groupBy("conv_id", "slice")
        .count()
        .select("conv_id", "slice", offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "slice").orderBy("place", "turn", "message")
    )
    return sliced.join(slice_offsets, ["conv_id", "slice"]).withColumn(
        "position", col("before") + row_number - 1
    )
