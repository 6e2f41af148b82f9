"""DuckDB reference query for the only training plan result that is independent of model fitting."""

from flowwarden.plans.flows_sql import CLASS_INDEX_TABLE
from flowwarden.plans.shared_sql import FEATURE_NAMES

FLOWS_TO_MODEL_BUNDLE = f"""
    SELECT 'features' AS list_name, (generate_subscripts(names, 1) - 1)::INTEGER AS position,
           unnest(names) AS entry
    FROM (SELECT {FEATURE_NAMES} AS names)
    UNION ALL
    SELECT 'labels', class_index, attack_category FROM ({CLASS_INDEX_TABLE})
"""
