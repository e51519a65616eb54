-- companies_without_branches: the same rows in SQL, over the raw extract tables.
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
branches AS (
    SELECT company_id, branch_no, check_digits,
           upper(trim(trade_name, ' ' || chr(160))) AS trade_name,
           upper(trim(status_code, ' ' || chr(160))) AS status_code,
           trim(activity_code, ' ' || chr(160)) AS activity_code,
           upper(trim(district, ' ' || chr(160))) AS district,
           upper(trim(state, ' ' || chr(160))) AS state,
           upper(trim(municipality_code, ' ' || chr(160))) AS municipality_code
    FROM branch_extract
)
SELECT company_id, count(*) AS company_rows
FROM companies
WHERE company_id NOT IN (SELECT company_id FROM branches WHERE company_id IS NOT NULL)
GROUP BY company_id
