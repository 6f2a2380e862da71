-- The spellings of the category and text columns with a small vocabulary.
-- uses: spellings, foreign_key_roles
SELECT spellings.* FROM spellings JOIN foreign_key_roles USING (table_name, column_name)
WHERE semantic_role IN ('category', 'text') AND vocabulary <= 300
