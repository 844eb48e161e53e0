-- The empty string stands for the end of a text.
WITH tokens AS (
    SELECT doc_id,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS words FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((seen + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (words + 1)))) AS base_score
FROM tokens JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
