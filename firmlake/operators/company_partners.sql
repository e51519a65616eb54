-- company_partners: the same rows in SQL, over the raw extract tables.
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
SELECT * FROM company_partners
