WITH measured AS (
    SELECT [bu_leader, collection_agent] AS key, days_to_pay::DOUBLE AS value
    FROM {{delay_history}} WHERE bu_leader IS NOT NULL AND collection_agent IS NOT NULL
)
SELECT key[1] AS bu_leader, key[2] AS collection_agent, * EXCLUDE (key, p25, p75) FROM {{profile_statistics}}
