-- What the daily model has to beat: each company's mean over the last four known weeks.
SELECT company, count(*) / 28 FROM {{clean_ledger}}
WHERE status = 'past' AND DATE '2024-06-02' - collection_date BETWEEN 0 AND 27 GROUP BY company
