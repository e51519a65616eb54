-- branch_labels: the same rows in SQL, over the raw extract tables.
WITH branches AS (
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
)
, branch_list AS (SELECT DISTINCT company_id, branch_no, check_digits, trade_name, state, municipality_code, municipality_name, status_code, activity_code, activity_name FROM branch_rows)
SELECT company_id, branch_no, check_digits, status_code, activity_code,
       company_id || '/' || branch_no || '-' || check_digits AS tax_id_label,
       coalesce(nullif(trade_name, ''), '---') AS trade_name_label,
       coalesce(nullif(activity_name, ''), 'Descrição não disponível') AS activity_label,
       coalesce(nullif(municipality_name, ''), municipality_code) || ' / ' || state AS location_label,
       CASE status_code WHEN '02' THEN 'Ativa (02)' WHEN '04' THEN 'Inapta (04)'
            WHEN '08' THEN 'Baixada (08)' ELSE status_code END AS status_label
FROM branch_list
