-- The rungs of each profile at one grain. Each is the next sorted candidate that clears the last rung.
WITH candidates AS (
    SELECT key, list_sort([median, mode, mean, p80, p100]
                          || [p100 + 15 * n FOR n IN range(1, {{extra_rungs}} + 1)]) AS delays
    FROM {{grain_profiles}} WHERE count > 0
), thinned AS (
    SELECT key, list_reduce([[delay] FOR delay IN delays], lambda rungs, one:
        CASE WHEN one[1] - (rungs[-1] * (1 + {{ratio}}) + {{gap}}) >= 1e-9 THEN rungs || one ELSE rungs END) AS ladder
    FROM candidates
), kept AS (
    SELECT key, unnest(range(1, len(ladder) + 1))::INT AS rung, unnest(ladder) AS delay FROM thinned
)
SELECT key, rung, delay AS delay_days, round_even(round(delay - {{lead}}, 9), 0)::INT AS offset_days
FROM kept
