WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS all_documents, sum(tf) AS all_terms FROM postings
), normalisers AS (
    SELECT doc_id, 100 - 90 + (90 * sum(tf) * all_documents) // all_terms AS normaliser
    FROM postings, corpus GROUP BY doc_id, all_documents, all_terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * all_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, all_documents
), scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * normaliser)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item)
    JOIN postings USING (term) JOIN weights USING (term) JOIN normalisers USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
