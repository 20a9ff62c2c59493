"""DuckDB reference queries for the expected contents of the live tables after all messages have been processed."""

from collections.abc import Iterable

from panelcast.columns import ALL_FACTORS, REGIME_MODEL_FACTORS
from panelcast.plans.evaluation_sql import COUNTED, SCORED
from panelcast.plans.risk_sql import RETURN_PARTS
from panelcast.plans.saved_sql import BLENDED_FORECASTS, REGIME_FORECASTS
from panelcast.plans.shared_sql import clean_columns_sql, label, pearson_sql, r_score
from panelcast.streaming.deadlines import CANDIDATE_HOURS


def _winners(feed_table: str, values: Iterable[str]) -> str:
    return f"""
        SELECT timestamp, id, message_id, {clean_columns_sql(values)} FROM {feed_table}
        WHERE timestamp IS NOT NULL AND id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY timestamp, id ORDER BY message_id DESC) = 1"""


_FEEDS = f"panel AS ({_winners('feature_feed', ALL_FACTORS)}), returned AS ({_winners('return_feed', ['y'])})"

STREAM_REGIME_FORECAST = f"""
    WITH {_FEEDS}, {REGIME_FORECASTS}
    SELECT timestamp, id, message_id, y_hat FROM panel JOIN forecasts USING (timestamp, id)"""

STREAM_BLENDED_FORECAST = f"""
    WITH {_FEEDS}, {BLENDED_FORECASTS}
    SELECT timestamp, id, message_id, pooled, grouped, y_hat FROM panel JOIN forecasts USING (timestamp, id)"""

STREAM_FORECAST_REWARDS = f"""
    WITH {_FEEDS}, {REGIME_FORECASTS}
    SELECT timestamp, count(*) AS n_rows, count(y_hat) AS n_forecast, {r_score("coalesce(y_hat, 0)")} AS r_score
    FROM returned LEFT JOIN forecasts USING (timestamp, id) WHERE y IS NOT NULL GROUP BY timestamp"""

STREAM_LABELLED_ROWS = f"""
    WITH {_FEEDS}
    SELECT timestamp, id, panel.message_id AS feature_message_id, returned.message_id AS return_message_id,
        {", ".join(REGIME_MODEL_FACTORS)}, y
    FROM panel JOIN returned USING (timestamp, id) WHERE y IS NOT NULL"""

STREAM_MARKET_SERIES = f"""
    WITH {_FEEDS}
    SELECT timestamp, count(*) AS n_rows, count(y) AS n_returns, coalesce(avg(y), 0) AS market,
        stddev_samp(y) AS y_stddev
    FROM returned GROUP BY timestamp"""

STREAM_REGIME_CURVES = f"""
    WITH {_FEEDS},
    series AS (
        SELECT {label("technical_22")} AS regime, timestamp, count(*) AS n_rows, avg(y) AS mean_return
        FROM panel JOIN returned USING (timestamp, id) WHERE y IS NOT NULL GROUP BY ALL)
    SELECT *, sum(mean_return) OVER (PARTITION BY regime ORDER BY timestamp) AS cum_return FROM series"""

STREAM_PERIOD_REWARDS = f"""
    WITH {SCORED}
    SELECT model, timestamp, revision, count(*) AS n_rows, count(y_hat) AS n_forecast, {r_score("f")} AS r_score
    FROM submitted GROUP BY model, timestamp, revision"""

STREAM_OVERALL_SCORE = f"""
    WITH {SCORED}
    SELECT model, count(DISTINCT timestamp) AS n_periods, count(*) AS n_rows, {r_score("f")} AS r_score,
        {pearson_sql("y", "f")} AS correlation
    FROM submitted GROUP BY model"""

STREAM_SETTLEMENT_MONITOR = f"""
    WITH messages AS (
        SELECT * FROM (
            SELECT 'features' AS feed, message_id, sent_at, timestamp, id FROM feature_feed
            UNION SELECT 'returns', message_id, sent_at, timestamp, id FROM return_feed)
        WHERE timestamp IS NOT NULL AND id IS NOT NULL),
    closes AS (SELECT timestamp, min(sent_at) + INTERVAL 72 HOURS AS closes_at FROM messages GROUP BY timestamp),
    late AS (
        SELECT timestamp, count(*) FILTER (sent_at > closes_at AND feed = 'features') AS n_late_features,
            count(*) FILTER (sent_at > closes_at AND feed = 'returns') AS n_late_returns
        FROM messages JOIN closes USING (timestamp) GROUP BY timestamp),
    timely_features AS (SELECT * FROM feature_feed JOIN closes USING (timestamp) WHERE sent_at <= closes_at),
    timely_returns AS (SELECT * FROM return_feed JOIN closes USING (timestamp) WHERE sent_at <= closes_at),
    panel AS ({_winners("timely_features", REGIME_MODEL_FACTORS)}), {REGIME_FORECASTS},
    scored AS (
        SELECT timestamp, y, y_hat, coalesce(y_hat, 0) AS f
        FROM ({_winners("timely_returns", ["y"])}) LEFT JOIN forecasts USING (timestamp, id) WHERE y IS NOT NULL)
    SELECT timestamp, count(y) AS n_rows, count(y_hat) AS n_forecast, n_late_features, n_late_returns,
        {r_score("f")} AS r_score, {pearson_sql("y", "f")} AS correlation,
        (SELECT {r_score("f")} FROM scored) AS overall_r_score,
        (SELECT {pearson_sql("y", "f")} FROM scored) AS overall_correlation
    FROM late LEFT JOIN scored USING (timestamp) GROUP BY timestamp, n_late_features, n_late_returns"""

SETTLEMENT_DEADLINE_COSTS = f"""
    WITH messages AS (
        SELECT * FROM (
            SELECT 'feature_feed' AS feed, message_id, sent_at, timestamp, id FROM feature_feed
            UNION SELECT 'return_feed', message_id, sent_at, timestamp, id FROM return_feed)
        WHERE timestamp IS NOT NULL AND id IS NOT NULL),
    periods AS (
        SELECT *, opens_at + to_hours(hours) AS closes_at FROM (
            SELECT timestamp, min(sent_at) AS opens_at, unnest({list(CANDIDATE_HOURS)}) AS hours
            FROM messages GROUP BY timestamp)),
    held AS (
        SELECT own.hours, own.timestamp, count(*) AS n_open_periods
        FROM periods own JOIN periods other
            ON own.hours = other.hours AND own.closes_at BETWEEN other.opens_at AND other.closes_at
        GROUP BY ALL),
    keys AS (
        SELECT hours, feed, timestamp, id, count(*) AS n_messages, count(*) FILTER (sent_at > closes_at) AS n_late,
            max(message_id) AS winner, max(message_id) FILTER (sent_at <= closes_at) AS settled_on
        FROM messages JOIN periods USING (timestamp) GROUP BY ALL)
    SELECT hours::DOUBLE AS open_hours, feed, timestamp, sum(n_messages)::BIGINT AS n_messages,
        sum(n_late)::BIGINT AS n_late, count(*) AS n_keys, count(*) FILTER (settled_on IS NULL) AS n_missed_keys,
        count(*) FILTER (settled_on < winner) AS n_stale_keys, n_open_periods
    FROM keys JOIN held USING (hours, timestamp) GROUP BY hours, feed, timestamp, n_open_periods"""

STREAM_BETA_LABELS = f"""
    WITH panel AS (
        SELECT timestamp, id, message_id, if(message_id IS NULL, stored.y, returned.y) AS y, NULL AS technical_22
        FROM (SELECT timestamp, id, {clean_columns_sql(["y"])} FROM factor_panel) stored
        FULL JOIN ({_winners("return_feed", ["y"])}) returned USING (timestamp, id)),
    {RETURN_PARTS}
    SELECT timestamp, id, message_id, panel.y, market,
        lead(timestamp, 19) OVER (PARTITION BY id ORDER BY timestamp) AS frame_end, beta, ols_beta
    FROM pooled JOIN panel USING (timestamp, id)"""

FORECAST_LEDGER_UPSERT = f"WITH {COUNTED} SELECT * FROM counted"
