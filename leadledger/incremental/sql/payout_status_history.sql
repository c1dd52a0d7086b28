WITH versions AS (
    SELECT *, coalesce(CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                            THEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') END, created_at) AS valid_from
    FROM payouts
    WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY seq DESC) = 1
), changes AS (
    SELECT * FROM versions
    QUALIFY {'s': status, 'r': revenue}
        IS DISTINCT FROM lag({'s': status, 'r': revenue}) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       valid_from = max(valid_from) OVER (PARTITION BY id) AS is_current,
       status, revenue, partner_full_id AS partner_id, country
FROM changes
