"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries deliberately use naive techniques (whole-partition windows, pairwise joins and
recursion) so that they verify the Spark code independently instead of duplicating its logic.
"""

from flowwarden.schema import FEATURES, STATISTICS, get_live_headers

_NUMBER_PATTERN = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?"


def number(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{_NUMBER_PATTERN}') "
        f"THEN try_cast(trim({expr}, ' ') AS DOUBLE) END"
    )


def exact_int_sql(expr: str) -> str:
    return f"CASE WHEN {expr} = floor({expr}) THEN try_cast({expr} AS INTEGER) END"


TYPED_FLOWS = f"""
    typed AS (
        SELECT * REPLACE ({number("flow_bytes_s")} AS flow_bytes_s,
                          {number("flow_packets_s")} AS flow_packets_s)
        FROM labelled_flows
    )"""

ALL_FINITE = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)
FEATURE_VALUES = "[" + ", ".join(f"{name}::DOUBLE" for name in FEATURES) + "]"
FEATURE_NAMES = str(list(FEATURES))

USABLE_FLOWS = f"""{TYPED_FLOWS},
    valid AS (
        SELECT * FROM typed JOIN label_families USING (raw_label)
        WHERE attempted_category = -1 AND src_port != 0 AND dst_port != 0 AND protocol != 0
    ),
    cleaned AS (SELECT * FROM valid WHERE NOT isinf(flow_bytes_s) AND NOT isinf(flow_packets_s)),
    usable AS (
        SELECT *, CASE WHEN ('0x' || left(md5('42:' || id), 8))::BIGINT % 100 < 70
                       THEN 'train' ELSE 'test' END AS split_name
        FROM cleaned WHERE {ALL_FINITE}
    )"""


def live_fields_sql(lookup_sql) -> str:
    """Build a live flow's SELECT list; ``lookup_sql(key)`` returns SQL for a key's string value."""

    def field_sql(name: str) -> str:
        candidates = (
            f"nullif({lookup_sql(key)}, '')" for key in get_live_headers(name)
        )
        return f"coalesce({', '.join(candidates)})"

    statistics_sql = ", ".join(
        f"{number(field_sql(name))} AS {name}" for name in STATISTICS
    )
    return f"""
        {field_sql("flow_id")} AS flow_id,
        {field_sql("src_ip")} AS src_ip, {exact_int_sql(number(field_sql("src_port")))} AS src_port,
        {field_sql("dst_ip")} AS dst_ip, {exact_int_sql(number(field_sql("dst_port")))} AS dst_port,
        {number(field_sql("protocol"))} AS protocol,
        CASE WHEN regexp_full_match({field_sql("ts")}, '{_TIMESTAMP_PATTERN}')
             THEN try_cast({field_sql("ts")} || '+00' AS TIMESTAMPTZ) END AS ts,
        {statistics_sql}"""


LIVE_MESSAGES = f"""
    texts AS MATERIALIZED (SELECT *, try(decode(payload)) AS text FROM flow_messages),
    objects AS MATERIALIZED (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts
    ),
    live AS (
        SELECT msg_offset, sent_at, payload, object IS NOT NULL AS readable,
               nullif(object ->> 'source_file', '') AS source_file,
               {live_fields_sql(lambda key: f'''(object ->> '$."{key}"')''')}
        FROM objects
    )"""


def forest_prediction_ctes(source_table: str, key_col: str) -> str:
    """Build the CTEs that score each distinct key in a table with the random forest.

    ``walk`` holds the visited tree nodes, ``forest_odds`` the class probabilities and ``forest``
    the predictions.
    """
    return f"""
    forest_model AS (SELECT * FROM model_bundles WHERE model_name = 'forest'),
    nodes AS (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_id, unnest(nodes, max_depth := 2)
        FROM forest_trees
    ),
    inputs AS (
        SELECT DISTINCT {key_col} AS row_key, {FEATURE_VALUES} AS x FROM {source_table}
    ),
    tests AS (
        SELECT nodes.*, list_position({FEATURE_NAMES}, feature_names[feature_index + 1]) AS slot
        FROM nodes, forest_model WHERE feature_index >= 0
    ),
    walk AS (
        SELECT row_key, tree_id, 0 AS node_id, NULL::INTEGER AS parent_id FROM inputs, forest_trees
        UNION ALL
        SELECT row_key, tree_id,
               CASE WHEN x[slot] <= threshold THEN left_child ELSE right_child END, node_id
        FROM walk JOIN tests USING (tree_id, node_id) JOIN inputs USING (row_key)
    ),
    forest_odds AS (
        SELECT row_key, class_no, sum(share) / (SELECT count(*) FROM forest_trees) AS probability
        FROM (
            SELECT row_key, generate_subscripts(class_shares, 1) AS class_no,
                   unnest(class_shares) AS share
            FROM walk JOIN nodes USING (tree_id, node_id) WHERE feature_index < 0
        )
        GROUP BY row_key, class_no
    ),
    forest AS (
        SELECT row_key, model_name, (class_no - 1)::INTEGER AS class_index,
               label_names[class_no] AS predicted_category, probability AS confidence
        FROM forest_odds, forest_model
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY probability DESC, class_no) = 1
    )"""


# Must follow `forest_prediction_ctes`, which defines the shared `inputs` CTE.
LINEAR_PREDICTION_CTES = f"""
    weights AS (
        SELECT label_names[class_no] AS label, class_no, intercepts[class_no] AS intercept,
               list_position({FEATURE_NAMES}, unnest(feature_names)) AS slot,
               unnest(coefficients[class_no]) AS coefficient, unnest(feature_stds) AS std
        FROM (SELECT *, generate_subscripts(label_names, 1) AS class_no
              FROM model_bundles WHERE model_name = 'linear')
    ),
    logits AS (
        SELECT row_key, class_no, label, bool_and(coalesce(isfinite(x[slot]), false)) AS defined,
               intercept + sum(CASE WHEN std = 0 THEN 0 ELSE coefficient * x[slot] / std END) AS z
        FROM inputs, weights GROUP BY row_key, class_no, label, intercept
    ),
    linear AS (
        SELECT row_key, 'linear' AS model_name,
               CASE WHEN defined THEN first(class_no ORDER BY z DESC, class_no) - 1 END::INTEGER
                   AS class_index,
               CASE WHEN defined THEN first(label ORDER BY z DESC, class_no) ELSE 'UNKNOWN' END
                   AS predicted_category,
               CASE WHEN defined THEN 1 / sum(exp(z - top)) END AS confidence
        FROM (SELECT *, max(z) OVER (PARTITION BY row_key) AS top FROM logits)
        GROUP BY row_key, defined
    )"""

# Cast to decimal so 0.285 rounds up; as a double it is slightly smaller and would round down.
CONFIDENCE_PERCENT = "round(confidence::DECIMAL(18, 12) * 100)::INTEGER"
