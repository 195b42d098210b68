-- The Porter stem of each token in english_words (token), one step of the algorithm at a time.
-- A y that is a consonant is written Y along the way.
WITH marked AS (
    SELECT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w FROM english_words
), step_1a AS (
    SELECT token, CASE WHEN w LIKE '%sses' OR w LIKE '%ies' THEN left(w, -2)
                       WHEN w LIKE '%s' AND w NOT LIKE '%ss' THEN left(w, -1) ELSE w END AS w
    FROM marked
), step_1b AS (
    SELECT token, CASE
        WHEN w LIKE '%eed' THEN if(regexp_matches(left(w, -3), '[aeiouy][^aeiouy]'), left(w, -1), w)
        WHEN stem = w OR NOT regexp_matches(stem, '[aeiouy]') THEN w
        WHEN regexp_matches(stem, '(at|bl|iz)$') THEN stem || 'e'
        WHEN regexp_matches(stem, '.[^aeiouylsz]$') AND lower(stem[-1]) = stem[-2]
            THEN left(stem, -1)
        WHEN regexp_matches(stem, '^[^aeiouy]+[aeiouy][^aeiouywxY]$') THEN stem || 'e'
        ELSE stem END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS stem FROM step_1a)
), step_1c AS (
    SELECT token, if(regexp_matches(w, '[aeiouy].*[yY]$'), left(w, -1) || 'i', w) AS w FROM step_1b
), step_2 AS (
    SELECT token, if(regexp_matches(stem, '[aeiouy][^aeiouy]'), stem || CASE ending
        WHEN 'ational' THEN 'ate' WHEN 'tional' THEN 'tion' WHEN 'enci' THEN 'ence'
        WHEN 'anci' THEN 'ance' WHEN 'izer' THEN 'ize' WHEN 'bli' THEN 'ble' WHEN 'alli' THEN 'al'
        WHEN 'entli' THEN 'ent' WHEN 'eli' THEN 'e' WHEN 'ousli' THEN 'ous'
        WHEN 'ization' THEN 'ize' WHEN 'ation' THEN 'ate' WHEN 'ator' THEN 'ate'
        WHEN 'alism' THEN 'al' WHEN 'iveness' THEN 'ive' WHEN 'fulness' THEN 'ful'
        WHEN 'ousness' THEN 'ous' WHEN 'aliti' THEN 'al' WHEN 'iviti' THEN 'ive'
        WHEN 'biliti' THEN 'ble' WHEN 'logi' THEN 'log' ELSE '' END, w) AS w
    FROM (
        SELECT *, regexp_extract(w, '(ational|tional|enci|anci|izer|bli|alli|entli|eli|ousli|'
                   || 'ization|ation|ator|alism|iveness|fulness|ousness|aliti|iviti|biliti|logi)$')
                   AS ending,
               left(w, len(w) - len(ending)) AS stem
        FROM step_1c
    )
), step_3 AS (
    SELECT token, if(regexp_matches(stem, '[aeiouy][^aeiouy]'), stem || CASE
        WHEN ending IN ('icate', 'iciti', 'ical') THEN 'ic' WHEN ending = 'alize' THEN 'al'
        ELSE '' END, w) AS w
    FROM (
        SELECT *, regexp_extract(w, '(icate|ative|alize|iciti|ical|ful|ness)$') AS ending,
               left(w, len(w) - len(ending)) AS stem
        FROM step_2
    )
), step_4 AS (
    SELECT token, if(len(regexp_extract_all(stem, '[aeiouy][^aeiouy]')) > 1
                     AND (ending != 'ion' OR stem[-1] IN ('s', 't')), stem, w) AS w
    FROM (
        SELECT *, regexp_extract(w, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|'
                   || 'ate|iti|ous|ive|ize)$') AS ending,
               left(w, len(w) - len(ending)) AS stem
        FROM step_3
    )
), step_5a AS (
    SELECT token, if(regexp_matches(w, '[aeiouy][^aeiouy].*e$')
                     AND NOT regexp_matches(w, '^[^aeiouy]+[aeiouy][^aeiouywxY]e$'),
                     left(w, -1), w) AS w
    FROM step_4
), step_5b AS (
    SELECT token, if(w LIKE '%ll' AND len(regexp_extract_all(w, '[aeiouy][^aeiouy]')) > 1,
                     left(w, -1), w) AS w
    FROM step_5a
)
SELECT token, if(len(token) <= 2, token, replace(w, 'Y', 'y')) AS stem FROM step_5b
