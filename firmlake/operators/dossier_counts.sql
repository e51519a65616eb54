-- dossier_counts: the same rows in SQL, over the raw extract tables.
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
),
branch_rows AS (
    SELECT b.company_id, b.branch_no, b.check_digits, b.trade_name, b.state,
           b.municipality_code, m.description AS municipality_name,
           b.status_code, b.activity_code, a.description AS activity_name
    FROM branches b
    LEFT JOIN municipality_codes m ON b.municipality_code = m.code
    LEFT JOIN activity_codes a ON b.activity_code = a.code
),
partners AS (
    SELECT company_id,
           upper(trim(partner_name, ' ' || chr(160))) AS partner_name,
           upper(trim(partner_role_code, ' ' || chr(160))) AS partner_role_code
    FROM partner_extract
),
company_partners AS (
    SELECT DISTINCT company_id, partner_name, partner_role_code
    FROM partners WHERE partner_name IS NOT NULL
)
, branch_list AS (SELECT DISTINCT company_id, branch_no, check_digits, trade_name, state, municipality_code, municipality_name, status_code, activity_code, activity_name FROM branch_rows)
SELECT ids.company_id,
       coalesce(b.n, 0) AS branch_count,
       coalesce(p.n, 0) AS partner_count
FROM (SELECT DISTINCT company_id FROM companies) ids
LEFT JOIN (SELECT company_id, count(*) AS n FROM branch_list GROUP BY company_id) b ON ids.company_id = b.company_id
LEFT JOIN (SELECT company_id, count(*) AS n FROM company_partners GROUP BY company_id) p ON ids.company_id = p.company_id
