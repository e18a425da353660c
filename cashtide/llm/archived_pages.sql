-- Each page's payload, and whether it revisits the page with the largest id and the same large payload.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS original
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN original END AS refers_to FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
