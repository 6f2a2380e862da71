-- The rows and columns of every table.
-- uses: null_profile
SELECT table_name, row_count, count(*)::INTEGER AS column_count FROM null_profile GROUP BY ALL
