SELECT orbit_name, count(*) AS launches, count(*) / sum(count(*)) OVER () AS share,
    nullif(count(orbit_name), 0) / sum(count(orbit_name)) OVER () AS recorded_share
FROM {{market_launches}} GROUP BY orbit_name
