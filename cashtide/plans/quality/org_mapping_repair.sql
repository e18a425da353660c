WITH listed AS (
    SELECT DISTINCT upper(COLUMNS(*)) FROM org_mapping
), used AS (
    SELECT nullif(COLUMNS(['cust_id', 'customer_name', 'company', 'company_id']), 'Not Available'),
           bu_leader, collection_agent, max(doc_date) AS last_doc_date
    FROM {{clean_ledger}} GROUP BY ALL
), choices AS (
    SELECT listed.*, last_doc_date, count(*) OVER (PARTITION BY listed.cust_id, listed.customer_name) AS listed
    FROM listed LEFT JOIN used
      ON listed.cust_id = used.cust_id AND listed.customer_name = used.customer_name
     AND listed.company IS NOT DISTINCT FROM used.company AND listed.company_id IS NOT DISTINCT FROM used.company_id
     AND listed.bu_leader IS NOT DISTINCT FROM used.bu_leader
     AND listed.collection_agent IS NOT DISTINCT FROM used.collection_agent
    UNION ALL BY NAME
    SELECT *, 0 AS listed FROM used ANTI JOIN listed USING (cust_id, customer_name)
)
SELECT cust_id, customer_name, company, company_id, bu_leader, collection_agent, listed,
       CASE listed WHEN 0 THEN 'added' WHEN 1 THEN 'kept' ELSE 'resolved' END AS action, last_doc_date
FROM choices WHERE cust_id IS NOT NULL AND customer_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cust_id, customer_name
    ORDER BY list_count([company, company_id, bu_leader, collection_agent]) DESC, last_doc_date DESC NULLS LAST,
             company NULLS LAST, company_id NULLS LAST, bu_leader NULLS LAST, collection_agent NULLS LAST) = 1
