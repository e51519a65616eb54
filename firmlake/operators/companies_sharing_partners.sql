-- companies_sharing_partners: the same rows in SQL, over the raw extract tables.
WITH partners AS (
    SELECT company_id,
           upper(trim(partner_name, ' ' || chr(160))) AS partner_name,
           upper(trim(partner_role_code, ' ' || chr(160))) AS partner_role_code
    FROM partner_extract
),
company_partners AS (
    SELECT DISTINCT company_id, partner_name, partner_role_code
    FROM partners WHERE partner_name IS NOT NULL
)
, held AS (
    SELECT DISTINCT partner_name, company_id FROM company_partners WHERE partner_name <> ''
), linking AS (
    SELECT * FROM held
    WHERE partner_name IN (SELECT partner_name FROM held GROUP BY partner_name
                           HAVING count(*) BETWEEN 2 AND 100)
)
SELECT a.company_id AS company_a, b.company_id AS company_b, count(*) AS shared_partners
FROM linking a JOIN linking b ON a.partner_name = b.partner_name AND a.company_id < b.company_id
GROUP BY a.company_id, b.company_id
