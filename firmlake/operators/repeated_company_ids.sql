-- repeated_company_ids: the same rows in SQL, over the raw extract tables.
WITH companies_lot AS (
    SELECT company_id,
           upper(trim(legal_name, ' ' || chr(160))) AS legal_name,
           legal_nature_code,
           responsible_role_code,
           CAST(trim(replace(share_capital, ',', '.'), ' ') AS DOUBLE) AS share_capital,
           size_code,
           nullif(trim(federative_entity, ' ' || chr(160)), '') AS federative_entity, lot FROM company_extract
)
, counted AS (
    SELECT company_id, count(*) AS rows, list_sort(list(DISTINCT lot)) AS lots
    FROM companies_lot GROUP BY company_id HAVING count(*) >= 2
), distinct_rows AS (
    SELECT company_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT company_id, legal_name, legal_nature_code, responsible_role_code,
                          share_capital, size_code, federative_entity FROM companies_lot)
    GROUP BY company_id
)
SELECT c.company_id, c.rows, d.distinct_rows, c.lots
FROM counted c JOIN distinct_rows d ON c.company_id = d.company_id
