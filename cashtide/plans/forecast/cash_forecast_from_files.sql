WITH loaded_ledger AS {{ledger_csv_ingest}}, loaded_plan AS {{exported_plan}}, loaded_mapping AS {{mapping_csv_ingest}}
FROM {{weekly_by_source invoice_ledger=loaded_ledger revenue_plan=loaded_plan customer_mapping=loaded_mapping}}
