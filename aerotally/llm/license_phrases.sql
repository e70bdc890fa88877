-- Where the three plain phrases stand: the first six columns of license_findings.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
labelled AS (
    SELECT doc_id, len(words) AS n_words,
           [CASE WHEN words[n : n + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                 WHEN words[n : n + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                 WHEN words[n : n + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
            FOR n IN generate_series(1, len(words))] AS found
    FROM worded
),
placed AS (SELECT *, [n FOR n IN range(n_words) IF found[n + 1] IS NOT NULL] AS places FROM labelled)
SELECT doc_id, n_words, len(places) AS n_base, places[1] AS first_word, places[-1] AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(found)), ','), '') AS base_labels
FROM placed
