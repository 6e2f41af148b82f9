"""DuckDB reference queries for the plans that apply saved models."""

from flowwarden.plans.shared_sql import (
    ALL_FINITE,
    CONFIDENCE_PERCENT,
    FEATURE_NAMES,
    FEATURE_VALUES,
    LINEAR_PREDICTION_CTES,
    LIVE_MESSAGES,
    USABLE_FLOWS,
    forest_prediction_ctes,
)

_SCORED_CTES = f"""RECURSIVE {USABLE_FLOWS}, {forest_prediction_ctes("typed", "id")}, {LINEAR_PREDICTION_CTES},
    verdicts AS (SELECT * FROM forest UNION ALL SELECT * FROM linear),
    scored AS (SELECT * FROM usable JOIN verdicts ON id = row_key),
    forest_scored AS (SELECT * FROM usable JOIN forest ON id = row_key)"""

SCORE_LABELLED_FLOWS = f"""
    WITH {_SCORED_CTES}
    SELECT id, model_name, class_index, predicted_category, confidence
    FROM typed JOIN verdicts ON id = row_key
"""

CONFUSION_MATRIX = f"""
    WITH {_SCORED_CTES}
    SELECT model_name, attack_category, predicted_category, count(*) AS flow_count
    FROM scored GROUP BY ALL
"""

PER_CLASS_METRICS = f"""
    WITH {_SCORED_CTES},
    classes AS (
        SELECT DISTINCT model_name, unnest([attack_category, predicted_category]) AS class_name
        FROM scored
    )
    SELECT model_name, class_name,
           count(*) FILTER (attack_category = class_name) AS actual_count,
           count(*) FILTER (predicted_category = class_name) AS predicted_count,
           count(*) FILTER (attack_category = class_name AND predicted_category = class_name)
               AS true_positives,
           if(predicted_count > 0, true_positives / predicted_count, 0) AS class_precision,
           if(actual_count > 0, true_positives / actual_count, 0) AS class_recall,
           2 * true_positives / (actual_count + predicted_count) AS f1
    FROM classes JOIN scored USING (model_name) GROUP BY model_name, class_name
"""

MODEL_ACCURACY_F1 = f"""
    SELECT model_name, sum(actual_count)::BIGINT AS flow_count,
           sum(true_positives) / flow_count AS accuracy,
           sum(actual_count * f1) / flow_count AS weighted_f1
    FROM ({PER_CLASS_METRICS}) GROUP BY model_name
"""

ALERT_THRESHOLD_SWEEP = f"""
    WITH {_SCORED_CTES},
    outcomes AS (
        SELECT threshold_pct::INTEGER AS threshold_pct, attack_category != 'BENIGN' AS attack,
               predicted_category != 'BENIGN' AND {CONFIDENCE_PERCENT} >= threshold_pct AS alerts
        FROM range(0, 101, 5) AS thresholds(threshold_pct) LEFT JOIN forest_scored ON true
    )
    SELECT threshold_pct, count(*) FILTER (attack AND alerts) AS true_alerts,
           count(*) FILTER (NOT attack AND alerts) AS false_alerts,
           true_alerts / nullif(count(*) FILTER (attack), 0) AS detection_rate,
           false_alerts / nullif(count(*) FILTER (NOT attack), 0) AS false_alarm_rate
    FROM outcomes GROUP BY threshold_pct
"""

CONFIDENCE_CALIBRATION = f"""
    WITH {_SCORED_CTES}
    SELECT predicted_category, least({CONFIDENCE_PERCENT} // 10 * 10, 90) AS band_pct,
           count(*) AS flow_count, avg(confidence) AS mean_confidence,
           count(*) FILTER (attack_category = predicted_category) / count(*) AS accuracy
    FROM forest_scored GROUP BY ALL
"""

# Compute AUC from the Mann-Whitney U statistic, using mid-ranks for ties.
CLASS_ROC_AUC = f"""
    WITH {_SCORED_CTES},
    ranked AS (
        SELECT label_names[class_no] AS class_name, attack_category = class_name AS positive,
               rank() OVER (PARTITION BY class_no ORDER BY probability)
                   + (count(*) OVER (PARTITION BY class_no, probability) - 1) / 2 AS mid_rank
        FROM usable JOIN forest_odds ON id = row_key, forest_model
    )
    SELECT class_name, count(*) FILTER (positive) AS positives,
           count(*) FILTER (NOT positive) AS negatives,
           (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT unnest(label_names) AS class_name FROM forest_model)
    LEFT JOIN ranked USING (class_name) GROUP BY class_name
"""

EXCLUDED_FLOW_VERDICTS = f"""
    WITH {_SCORED_CTES}
    SELECT CASE WHEN attempted_category IS DISTINCT FROM -1 THEN 'attempted'
                WHEN (src_port != 0 AND dst_port != 0 AND protocol != 0) IS NOT TRUE
                    THEN 'zero_endpoints'
                WHEN attack_category IS NULL THEN 'other_category'
                WHEN (isinf(flow_bytes_s) OR isinf(flow_packets_s)) IS NOT FALSE
                    THEN 'infinite_rates'
                WHEN ({ALL_FINITE}) IS NOT TRUE THEN 'non_finite_feature' END AS reason,
           raw_label, predicted_category, count(*) AS flow_count
    FROM typed LEFT JOIN label_families USING (raw_label) JOIN forest ON id = row_key
    WHERE reason IS NOT NULL GROUP BY ALL
"""

EXPLAIN_LIVE_ALERTS = f"""
    WITH RECURSIVE {LIVE_MESSAGES}, {forest_prediction_ctes("live", "msg_offset")},
    alerts AS (SELECT * FROM forest WHERE predicted_category != 'BENIGN'),
    credits AS (
        SELECT row_key, parent.feature_index + 1 AS feature_no,
               sum(child.class_shares[class_index + 1] - parent.class_shares[class_index + 1])
                   AS credit
        FROM walk JOIN alerts USING (row_key) JOIN nodes AS child USING (tree_id, node_id)
        JOIN nodes AS parent ON parent.tree_id = walk.tree_id AND parent.node_id = parent_id
        GROUP BY ALL
    ),
    contributions AS (
        SELECT *, coalesce(credit, 0) / (SELECT count(*) FROM forest_trees) AS contribution
        FROM (SELECT row_key, predicted_category, unnest(feature_names) AS feature,
                     generate_subscripts(feature_names, 1) AS feature_no
              FROM alerts, forest_model)
        LEFT JOIN credits USING (row_key, feature_no)
    )
    SELECT row_key AS msg_offset,
           (row_number() OVER strongest)::INTEGER AS position,
           predicted_category AS predicted_class, feature, contribution
    FROM contributions
    WINDOW strongest AS (PARTITION BY row_key ORDER BY contribution DESC, feature_no)
    QUALIFY position <= 3
"""

LIVE_FEATURE_DRIFT = f"""
    WITH {USABLE_FLOWS}, {LIVE_MESSAGES},
    observed AS (
        SELECT unnest({FEATURE_NAMES}) AS feature, unnest(x) AS value, is_live
        FROM (SELECT {FEATURE_VALUES} AS x, false AS is_live FROM usable
              UNION ALL SELECT {FEATURE_VALUES}, true FROM live)
    ),
    shares AS (
        SELECT *,
               count(*) FILTER (is_live) OVER up_to
                   / nullif(count(*) FILTER (is_live) OVER everything, 0)
               - count(*) FILTER (NOT is_live) OVER up_to
                   / nullif(count(*) FILTER (NOT is_live) OVER everything, 0) AS difference
        FROM observed WHERE isfinite(value)
        WINDOW everything AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
    )
    SELECT feature, count(*) FILTER (NOT is_live) AS labelled_count,
           count(*) FILTER (is_live) AS live_count,
           favg(value) FILTER (NOT is_live) AS labelled_mean,
           favg(value) FILTER (is_live) AS live_mean, max(abs(difference)) AS ks_distance
    FROM (SELECT unnest({FEATURE_NAMES}) AS feature) LEFT JOIN shares USING (feature)
    GROUP BY feature
"""
