FROM {{archived_run cutoff=2024-07-28 received_by=2024-07-28}}
UNION ALL FROM {{archived_run cutoff=2024-08-04 received_by=2024-08-04}}
UNION ALL FROM {{archived_run cutoff=2024-08-11 received_by=2024-08-11}}
UNION ALL FROM {{archived_run cutoff=2024-08-18 received_by=2024-08-18}}
