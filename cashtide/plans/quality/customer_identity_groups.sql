WITH RECURSIVE named AS (
    SELECT cust_id, if(upper(customer_name) = 'NOT AVAILABLE', NULL, customer_name) AS name,
           sum(if(status = 'present', amount, 0)) AS open_amount
    FROM {{clean_ledger}} WHERE upper(cust_id) <> 'NOT AVAILABLE' GROUP BY ALL
), links AS (
    SELECT DISTINCT a.cust_id AS one, b.cust_id AS other FROM named a JOIN named b USING (name)
), reached AS (
    SELECT cust_id, cust_id AS member FROM named
    UNION
    SELECT cust_id, other FROM reached JOIN links ON one = member
), members AS (
    SELECT cust_id, min(member) AS group_id FROM reached GROUP BY cust_id
), totals AS (
    SELECT group_id, count(DISTINCT cust_id) AS group_ids, count(DISTINCT name) AS group_names,
           sum(open_amount) AS group_open_amount
    FROM members JOIN named USING (cust_id) GROUP BY group_id
)
FROM members JOIN totals USING (group_id)
