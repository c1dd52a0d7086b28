-- Every field of every feed's lines, in order, with its type.
SELECT feed, unnest(range(1, len(fields) + 1)) AS position, unnest(fields) AS declaration,
       split_part(declaration, ' ', 1) AS name, split_part(declaration, ' ', 2) AS type
FROM (
    SELECT feed, string_split(fields, ', ') AS fields
    FROM (VALUES
        ('touches', 'lead_id bigint, crm_id, utm_source, utm_campaign, utm_term, payout money, currency, action, '
                    || 'created_at day_first_time, affid, country, utm_adgroup'),
        ('messages', 'lead_id bigint, subid, id bigint, scenario_name, status, action, postback_status, '
                     || 'date day_first_date'),
        ('conversions', 'conversion_id bigint, created_at time, updated_at, status, sub_id_4, sub_id_5, sub_id_7, '
                        || 'ts, campaign_group, country, revenue money, currency, click_id'),
        ('payouts', 'id bigint, created_at time, updated_at, status int, offer_id bigint, country, currency, '
                    || 'revenue money, payouts money, network_id, affiliates_params5, partner_full_id'),
        ('ad_events', 'date date, country, aff_id, event_name, transactions bigint, ad_revenue money, '
                      || 'total_revenue money'),
        ('email_rates', 'dt_from date, dt_to date, cost_usd money'),
        ('sms_rates', 'country, dt_from date, dt_to date, cost_uah money')
    ) declared(feed, fields)
)
