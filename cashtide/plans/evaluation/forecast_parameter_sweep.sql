SELECT *, (row_number() OVER (ORDER BY mean_abs_error NULLS LAST, gap_days, lead_days))::INT AS setting_rank
FROM (
    FROM {{replay_errors gap=7 lead=0}} UNION ALL FROM {{replay_errors gap=7 lead=2}}
    UNION ALL FROM {{replay_errors gap=7 lead=4}} UNION ALL FROM {{replay_errors gap=7 lead=6}}
    UNION ALL FROM {{replay_errors gap=14 lead=0}} UNION ALL FROM {{replay_errors gap=14 lead=2}}
    UNION ALL FROM {{replay_errors gap=14 lead=4}} UNION ALL FROM {{replay_errors gap=14 lead=6}}
    UNION ALL FROM {{replay_errors gap=21 lead=0}} UNION ALL FROM {{replay_errors gap=21 lead=2}}
    UNION ALL FROM {{replay_errors gap=21 lead=4}} UNION ALL FROM {{replay_errors gap=21 lead=6}}
)
