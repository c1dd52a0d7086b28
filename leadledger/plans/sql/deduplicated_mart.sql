-- uses: distinct_touches as touches, distinct_messages as messages, distinct_ad_events as ad_events
-- uses: newest_conversions as conversions, newest_payouts as payouts, partner_mart
SELECT * FROM partner_mart
