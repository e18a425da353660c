WITH months AS (
    SELECT (date_trunc('month', DATE '{{cutoff}}') - to_months(n::INT))::DATE AS month FROM range(1, 13) AS back(n)
), spans AS (
    SELECT coalesce(collection_agent, 'Not Available') AS agent, doc_date, due_date, amount,
           if(status = 'past', greatest(collection_date, doc_date), DATE 'infinity') AS closed_on
    FROM {{traceable_rows}}
)
SELECT agent AS collection_agent, month, sum(if(closed_on <= last_day(month), amount, 0)) AS collected,
       sum(if(closed_on > last_day(month) AND due_date < last_day(month), amount, 0)) AS left_overdue,
       collected / nullif(collected + left_overdue, 0) AS effectiveness
FROM spans JOIN months ON doc_date <= last_day(month) AND closed_on >= month
GROUP BY agent, month
