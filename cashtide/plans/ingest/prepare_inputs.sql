WITH loaded_ledger AS {{ledger_csv_ingest}}, loaded_plan AS {{exported_plan}}, loaded_mapping AS {{mapping_csv_ingest}}
SELECT 'ledger' AS table_name, count(*) AS row_count, count(DISTINCT cust_id) AS distinct_ids,
       count(DISTINCT customer_name) AS distinct_names, coalesce(sum(amount), 0) AS amount_total
FROM {{clean_ledger invoice_ledger=loaded_ledger}}
UNION ALL
SELECT 'plan', count(*), count(DISTINCT unique_id), count(DISTINCT customer_name1),
       coalesce(sum(list_sum([fcst_0, fcst_1, fcst_2, fcst_3])), 0)
FROM {{normalised_plan revenue_plan=loaded_plan}}
UNION ALL
SELECT 'mapping', count(*), count(DISTINCT cust_id), count(DISTINCT customer_name), NULL
FROM {{normalised_mapping customer_mapping=loaded_mapping}}
UNION ALL
SELECT 'weekday_profile', count(*), count(DISTINCT cust_id), count(DISTINCT customer_name), NULL
FROM {{weekday_profile invoice_ledger=loaded_ledger}}
