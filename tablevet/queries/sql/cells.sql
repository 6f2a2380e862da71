-- Every cell with its stripped text, its shape, and the number, moment and key it stands for.
-- uses: raw_cells
WITH texts AS (
    SELECT raw_value,
        regexp_replace(coalesce(raw_value, ''),
            '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM (SELECT DISTINCT raw_value FROM raw_cells)
),
shapes AS (
    SELECT *,
        lower(text) IN ('', 'na', 'n/a', 'nan', 'null', 'none', 'nil', '-', '?') AS is_missing,
        CASE
            WHEN text SIMILAR TO '\d{4}-\d\d-\d\d' THEN 'YYYY-MM-DD'
            WHEN text SIMILAR TO '\d{4}/\d\d/\d\d' THEN 'YYYY/MM/DD'
            WHEN text SIMILAR TO '\d\d/\d\d/\d{4}' THEN 'DD/MM/YYYY'
            WHEN text SIMILAR TO '\d\d-\d\d-\d{4}' THEN 'DD-MM-YYYY'
            WHEN text SIMILAR TO '\d\d\.\d\d\.\d{4}' THEN 'DD.MM.YYYY'
            WHEN text SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d+)?)?Z?'
                THEN 'YYYY-MM-DD hh:mm:ss'
        END AS date_format,
        CASE
            WHEN is_missing THEN NULL
            WHEN text SIMILAR TO '[+-]?\d+' THEN 'integer'
            WHEN text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' THEN 'float'
            WHEN lower(text) IN ('true', 'false', 'yes', 'no', 'y', 'n', 'oui', 'non', 't', 'f')
                THEN 'boolean'
            WHEN date_format LIKE '%ss' THEN 'datetime'
            WHEN date_format IS NOT NULL THEN 'date'
            ELSE 'string'
        END AS value_kind,
        CASE
            WHEN date_format LIKE 'DD%' THEN text[7:10] || '-' || text[4:5] || '-' || text[1:2]
            WHEN date_format IS NOT NULL THEN replace(rtrim(text, 'Z'), '/', '-')[1:26]
        END AS iso
    FROM texts
),
meanings AS (
    SELECT * EXCLUDE (iso),
        CASE WHEN value_kind IN ('integer', 'float') AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN iso >= '0001' AND iso[12:13] != '24' THEN try_cast(iso AS TIMESTAMP) END
            AS moment,
        CASE WHEN NOT is_missing THEN regexp_replace(text, '^([+-]?\d+)\.0+$', '\1') END AS key
    FROM shapes
)
SELECT raw_cells.*, meanings.* EXCLUDE (raw_value)
FROM raw_cells JOIN meanings ON raw_cells.raw_value IS NOT DISTINCT FROM meanings.raw_value
