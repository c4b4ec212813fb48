-- Every word inside a window of 35 words that also starts somewhere else is removed.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
repeated AS (
    SELECT doc_id, start
    FROM (SELECT *, unnest(generate_series(1, len(words) - 34)) AS start FROM texts)
    QUALIFY count(*) OVER (PARTITION BY md5(array_to_string(words[start:start + 34], ' '))) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(start, start + 34)) AS position FROM repeated
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
    ANTI JOIN removed USING (doc_id, position)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
