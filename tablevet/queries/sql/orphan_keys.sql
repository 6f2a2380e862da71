-- The rows of every link whose key has no parent.
-- uses: links
SELECT from_table, from_column, to_table, to_column, null_count,
    coalesce(sum(frequency) FILTER (is_known IS NULL), 0)::BIGINT AS orphan_count,
    round_even(10000.0 * (sum(frequency) - orphan_count) / sum(frequency), 0) / 100 AS match_pct,
    coalesce((list(key ORDER BY key) FILTER (is_known IS NULL))[:5], []) AS orphan_samples
FROM links NATURAL JOIN null_profile NATURAL JOIN key_values NATURAL LEFT JOIN parent_keys
GROUP BY from_table, from_column, to_table, to_column, null_count
