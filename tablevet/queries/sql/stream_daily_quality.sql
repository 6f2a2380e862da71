-- Gaps, unusable weights and repeated rows per day of all scans.
-- uses: cells, whole_rows
WITH scans AS (
    SELECT table_name, row_seq,
        max(moment::DATE) FILTER (column_name = 'scanned_at') AS scan_day,
        bool_or(column_name = 'order_id' AND is_missing) AS lacks_order,
        bool_or(column_name = 'gross_weight' AND NOT is_missing AND number IS NULL)
            AS has_bad_weight
    FROM cells WHERE table_name = 'shipment_scans'
    GROUP BY ALL
)
SELECT scan_day, count(*) AS row_count, count(*) FILTER (lacks_order) AS missing_order_count,
    count(*) FILTER (has_bad_weight) AS bad_weight_count,
    count(*) - count(DISTINCT content) AS duplicate_row_count
FROM scans NATURAL JOIN whole_rows WHERE scan_day IS NOT NULL
GROUP BY ALL
