WITH shares AS (
    SELECT launch_year, flights AS n, n / sum(n) OVER (PARTITION BY launch_year) AS share
    FROM {{provider_years}} WHERE provider_id IS NOT NULL
)
SELECT launch_year, count(*) AS providers, sum(n)::BIGINT AS flights, max(share) AS leader_share,
    sum(share * share) AS hhi, 1 / hhi AS effective_providers
FROM shares GROUP BY launch_year
