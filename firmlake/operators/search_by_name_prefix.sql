-- search_by_name_prefix: the same rows in SQL, over the raw extract tables.
WITH companies AS (
    SELECT company_id,
           upper(trim(legal_name, ' ' || chr(160))) AS legal_name,
           legal_nature_code,
           responsible_role_code,
           CAST(trim(replace(share_capital, ',', '.'), ' ') AS DOUBLE) AS share_capital,
           size_code,
           nullif(trim(federative_entity, ' ' || chr(160)), '') AS federative_entity
    FROM company_extract
),
candidates AS (
    SELECT c.company_id, c.legal_name, c.legal_nature_code, n.description AS legal_nature
    FROM companies c LEFT JOIN legal_nature_codes n ON c.legal_nature_code = n.code
)
SELECT company_id, legal_name, legal_nature_code, legal_nature
FROM candidates
WHERE legal_name ILIKE 'padaria' || '%'
ORDER BY lower(legal_name) NULLS LAST, company_id NULLS LAST, legal_name NULLS LAST, legal_nature_code NULLS LAST, legal_nature NULLS LAST
LIMIT 50
