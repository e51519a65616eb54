-- request_outcome_summary: the same rows in SQL, over the raw extract tables.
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
candidates AS (
    SELECT c.company_id, c.legal_name, c.legal_nature_code, n.description AS legal_nature
    FROM companies c LEFT JOIN legal_nature_codes n ON c.legal_nature_code = n.code
),
requests AS (
    SELECT request_id, any_value(tax_id) AS tax_id, any_value(name) AS name,
           any_value(action) AS action, any_value(target_id) AS target_id
    FROM lookup_requests GROUP BY request_id
)
, search_batch AS (
    SELECT request_id, company_id, legal_name, legal_nature_code, legal_nature
    FROM (
        SELECT r.request_id, c.*,
               row_number() OVER (PARTITION BY r.request_id ORDER BY lower(c.legal_name) NULLS LAST, c.company_id NULLS LAST, c.legal_name NULLS LAST, c.legal_nature_code NULLS LAST, c.legal_nature NULLS LAST) AS rn
        FROM requests r JOIN candidates c
          ON (coalesce(r.tax_id, '') = '' OR (length(regexp_replace(r.tax_id, '[^0-9]', '', 'g')) >= 8
                                       AND c.company_id = left(regexp_replace(r.tax_id, '[^0-9]', '', 'g'), 8)))
      AND (coalesce(r.name, '') = '' OR c.legal_name ILIKE r.name || '%')
        WHERE r.action IS NULL OR r.action = 'search'
    ) WHERE rn <= 50
),
resolved AS (
    SELECT r.request_id,
           CASE WHEN r.action IS NULL OR r.action = 'search' THEN
                    CASE coalesce(m.n, 0) WHEN 0 THEN 'not_found' WHEN 1 THEN 'dossier' ELSE 'list' END
                WHEN r.action = 'dossier' THEN
                    CASE WHEN coalesce(r.target_id, '') = '' THEN 'invalid'
                         WHEN r.target_id IN (SELECT company_id FROM companies) THEN 'dossier'
                         ELSE 'not_found' END
                ELSE 'invalid' END AS outcome,
           CASE WHEN (r.action IS NULL OR r.action = 'search') AND m.n = 1 THEN m.only_id
                WHEN r.action = 'dossier' AND coalesce(r.target_id, '') <> ''
                     AND r.target_id IN (SELECT company_id FROM companies) THEN r.target_id END AS company_id,
           CASE WHEN r.action IS NULL OR r.action = 'search' THEN coalesce(m.n, 0) END AS match_count,
           CASE WHEN r.action IS NULL OR r.action = 'search' THEN 'search'
                WHEN r.action = 'dossier' THEN 'dossier' ELSE 'other' END AS action_kind
    FROM requests r
    LEFT JOIN (SELECT request_id, count(*) AS n, min(company_id) AS only_id FROM search_batch GROUP BY request_id) m
      ON r.request_id = m.request_id
)
SELECT action_kind, outcome, count(*) AS requests FROM resolved GROUP BY action_kind, outcome
