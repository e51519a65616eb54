-- load_companies: the same rows in SQL, over the raw extract tables.
WITH companies AS (
    SELECT company_id,
           upper(trim(legal_name, ' ' || chr(160))) AS legal_name,
           legal_nature_code,
           responsible_role_code,
           CAST(trim(replace(share_capital, ',', '.'), ' ') AS DOUBLE) AS share_capital,
           size_code,
           nullif(trim(federative_entity, ' ' || chr(160)), '') AS federative_entity
    FROM company_extract
)
SELECT * FROM companies
