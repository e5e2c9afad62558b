SELECT launch_id, market.config_id, market.net, market.outcome, flight_no
FROM {{market_launches}} AS market LEFT JOIN {{flights}} USING (launch_id)
