"""DuckDB reference queries for the live detection plans."""

from flowwarden.plans.messages_sql import INBOX_LINES
from flowwarden.plans.shared_sql import (
    CONFIDENCE_PERCENT,
    LINEAR_PREDICTION_CTES,
    LIVE_MESSAGES,
    forest_prediction_ctes,
    exact_int_sql,
)

# The prediction log without its scoring timestamp, which differs between runs.
PREDICTIONS_WITHOUT_TIME = f"""
    WITH RECURSIVE {LIVE_MESSAGES}, {forest_prediction_ctes("live", "msg_offset")}
    SELECT msg_offset, source_file, src_ip, dst_ip, src_port, dst_port,
           {exact_int_sql("protocol")} AS protocol, predicted_category AS predicted_class,
           {CONFIDENCE_PERCENT} / 100 AS confidence
    FROM live JOIN forest ON msg_offset = row_key
"""

SHADOW_MODEL_AGREEMENT = f"""
    WITH RECURSIVE {LIVE_MESSAGES}, {forest_prediction_ctes("live", "msg_offset")}, {LINEAR_PREDICTION_CTES}
    SELECT forest.predicted_category AS forest_class, linear.predicted_category AS linear_class,
           count(*) AS message_count
    FROM forest JOIN linear USING (row_key) GROUP BY ALL
"""

_LINE_KEY = "source_file || '/' || line_no"

INBOX_TO_ALERTS = f"""
    WITH RECURSIVE {INBOX_LINES}, {forest_prediction_ctes("inbox_flows", _LINE_KEY)}
    SELECT source_file, src_ip, dst_ip, predicted_category AS predicted_class,
           count(*) AS flow_count
    FROM inbox_flows JOIN forest ON {_LINE_KEY} = row_key
    WHERE predicted_category != 'BENIGN' GROUP BY ALL
"""
