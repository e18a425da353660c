-- Near words are found here by leaving out each letter in turn, which shares no logic with pivotal grams.
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM {{word_occurrences}} WHERE length(word) >= 7 GROUP BY word HAVING count(*) >= 2
), shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), deletions AS (
    SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
), links(word, near) AS (
    SELECT one.word, other.word FROM shortened one JOIN shortened other USING (place, rest) WHERE one.word <> other.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
), neighbours AS (
    SELECT links.word, count(*) AS n_near, max(n) AS best_n, first(near ORDER BY n DESC, near) AS best
    FROM links JOIN words ON near = words.word GROUP BY links.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN best_n >= 10 * n THEN best END AS form, CASE WHEN best_n >= 10 * n THEN best_n END AS form_n
    FROM words LEFT JOIN neighbours USING (word)
), steps(word, reached, further) AS (
    SELECT word, word, form FROM forms
    UNION ALL SELECT steps.word, forms.word, forms.form FROM steps JOIN forms ON further = forms.word
)
SELECT word, form, reached AS root, n, n_near, form_n FROM forms JOIN steps USING (word) WHERE further IS NULL
