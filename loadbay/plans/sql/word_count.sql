-- How often each run of letters occurs in the documents.
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM documents)
GROUP BY word
