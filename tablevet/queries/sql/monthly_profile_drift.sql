-- Each column of the orders and the scans by month, compared with the month before.
-- uses: cells
WITH dated AS (
    SELECT table_name, row_seq, coalesce(strftime(moment, '%Y-%m'), 'unknown') AS period
    FROM cells
    WHERE table_name || '.' || column_name
        IN ('trade_orders.order_date', 'shipment_scans.scanned_at')
),
periods AS (
    SELECT table_name, period, count(*) AS row_count,
        CASE WHEN period != 'unknown'
            THEN lag(period) OVER (PARTITION BY table_name ORDER BY period) END AS previous_period
    FROM dated
    GROUP BY table_name, period
),
counted AS (
    SELECT table_name, column_name, period, previous_period, row_count, value_kind,
        CASE WHEN NOT is_missing THEN raw_value END AS value, count(*) AS frequency
    FROM cells JOIN dated USING (table_name, row_seq) JOIN periods USING (table_name, period)
    GROUP BY ALL
),
shares AS (
    SELECT *, frequency / row_count AS share,
        period = min(period) OVER (PARTITION BY table_name, column_name, value) AS is_new
    FROM counted
)
SELECT a.table_name, a.period, a.column_name, a.row_count,
    coalesce(sum(a.frequency) FILTER (a.value IS NULL), 0)::BIGINT AS null_count,
    count(a.value) AS distinct_count,
    CASE WHEN count(DISTINCT replace(a.value_kind, 'integer', 'float')) > 1 THEN 'mixed'
        ELSE coalesce(min(a.value_kind), 'string') END AS detected_type,
    a.previous_period,
    CASE WHEN a.previous_period IS NOT NULL THEN count(a.value) FILTER (a.is_new) END
        AS new_value_count,
    CASE WHEN a.previous_period IS NOT NULL
        THEN sum(greatest(a.share - coalesce(b.share, 0), 0)) END AS value_shift
FROM shares a LEFT JOIN shares b
    ON a.table_name = b.table_name AND a.column_name = b.column_name
    AND a.previous_period = b.period AND a.value IS NOT DISTINCT FROM b.value
GROUP BY a.table_name, a.period, a.column_name, a.row_count, a.previous_period
