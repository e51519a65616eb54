-- companies_by_legal_nature: the same rows in SQL, over the raw extract tables.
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
SELECT c.legal_nature_code, n.legal_nature, c.companies, c.capital
FROM (SELECT legal_nature_code, count(DISTINCT company_id) AS companies, sum(share_capital) AS capital
      FROM (SELECT DISTINCT legal_nature_code, company_id, share_capital FROM companies)
      GROUP BY legal_nature_code) c
LEFT JOIN (SELECT code, min(description) AS legal_nature FROM legal_nature_codes GROUP BY code) n
  ON c.legal_nature_code = n.code
