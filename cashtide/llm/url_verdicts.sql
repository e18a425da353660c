-- Each page's host and path, with the longest of the standard rules that fits them.
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), located AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), winners AS (
    SELECT DISTINCT ON (host, path) host, path, rule_host || rule_path AS rule, verdict
    FROM located JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule_host || rule_path) DESC
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN winners USING (host, path)
