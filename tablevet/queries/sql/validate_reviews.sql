-- Whether each review fits the review schema.
-- uses: reviews
SELECT review_id, table_name, len(sound)::INTEGER AS proposal_count,
    len([1 FOR is_sound IN sound IF is_sound IS NOT TRUE])::INTEGER AS invalid_count,
    invalid_count = 0 AS is_valid
FROM (
    SELECT review_id, table_name, list_concat(
        [e.column_name || e.reason IS NOT NULL AND e.semantic_role IN (
            'identifier', 'foreign_key', 'measure', 'date', 'category', 'text', 'flag')
            FOR e IN coalesce(role_corrections, [])],
        [e.column_name || e.reason || e.cell_value IS NOT NULL AND e.confidence BETWEEN 0 AND 1
            AND e.issue_type IN ('typo_suspected', 'out_of_range', 'other')
            FOR e IN coalesce(suspected_values, [])],
        [e.column_name || e.reason IS NOT NULL AND e.is_expected IS NOT NULL
            FOR e IN coalesce(missing_assessments, [])]) AS sound
    FROM reviews
)
