-- uses: compose_partner_key
WITH booked AS (
    SELECT unnest([partner_full_id, coalesce(k.partner_id, partner_full_id)]) AS partner_id,
           unnest([false, true]) AS rebuilt, country, coalesce(revenue, 0) AS cost
    FROM payouts JOIN compose_partner_key k USING (seq)
    WHERE status = 1
)
SELECT partner_id, country, sum(if(rebuilt, 0, cost))::DOUBLE AS exported_cost,
       sum(if(rebuilt, cost, 0))::DOUBLE AS rebuilt_cost, sum(if(rebuilt, cost, -cost))::DOUBLE AS correction
FROM booked
WHERE partner_id IS NOT NULL AND country IS NOT NULL
GROUP BY partner_id, country
HAVING correction <> 0
