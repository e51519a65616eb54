-- orphan_partners: the same rows in SQL, over the raw extract tables.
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
partners AS (
    SELECT company_id,
           upper(trim(partner_name, ' ' || chr(160))) AS partner_name,
           upper(trim(partner_role_code, ' ' || chr(160))) AS partner_role_code
    FROM partner_extract
)
SELECT company_id, count(*) AS partner_rows
FROM partners
WHERE company_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL)
GROUP BY company_id
