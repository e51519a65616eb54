-- company_labels: the same rows in SQL, over the raw extract tables.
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
SELECT c.company_id, c.legal_name,
       coalesce(nullif(n.description, ''), '---') AS list_nature_label,
       c.legal_nature_code || ' - ' || coalesce(nullif(n.description, ''), 'Não informada') AS nature_label,
       'R$ ' || CAST(c.share_capital AS VARCHAR) AS capital_label
FROM companies c LEFT JOIN legal_nature_codes n ON c.legal_nature_code = n.code
