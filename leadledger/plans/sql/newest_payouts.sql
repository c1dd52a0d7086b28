-- The newest version of each charge.
SELECT * FROM payouts QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1
